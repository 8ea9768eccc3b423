"""Synthetic labelled pages that bootstrap every extractor with common layouts before it is trained on crawl data.

The model uses page structure rather than wording, so the pages are generated by rules and contain placeholder text.
"""

from random import Random

from pyspark.sql import DataFrame, SparkSession

# Markup options for each page section: (semantic tag, class name).
_SECTION_MARKUP = {
    "header": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "advert"),
    "related": ("aside", "related"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ('section id="comments"', "comments"),
    "footer": ("footer", "footer"),
    "main": ("main", "content"),
    "article": ("article", "post"),
}


def generate_starter_pages(spark: SparkSession, n_pages: int = 800) -> DataFrame:
    """Generate pages with varied layouts as a DataFrame of `html` and `main_text`."""
    return spark.createDataFrame(
        map(compose_page, range(n_pages)), "html string, main_text string"
    )


def compose_page(seed: int) -> tuple[str, str]:
    """Generate a page's HTML and main text. Its sections use semantic tags, class names, a mix, or plain divs."""
    generator = _PageGenerator(Random(seed))
    return generator.body(), "\n".join(generator.main_blocks)


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random, self.main_blocks = rng, []
        self.styles = rng.choice(
            [
                ["tag"],
                ["class"],
                ["tag", "class"],
                ["tag", "class", "bare"],
                ["bare"],
                ["bare"],
            ]
        )
        self.title_tag = rng.choice(["h1"] * 4 + ["h2", "div"])
        self.text_tag = rng.choice(["p"] * 3 + ["div"])

    def body(self) -> str:
        if self.random.random() < 0.05:
            fragment_builders = [
                self.article,
                self.paragraph,
                lambda: self.main("span", self.sentence(3, 80)),
            ]
            return self.random.choice(fragment_builders)()
        top = self.some(0.6, self.header, self.menu, self.notice, self.advert)
        content = self.article() + self.some(
            0.4, self.related, self.comments, self.form
        )
        columns = [
            self.marked("main", content) if self.random.random() < 0.5 else content,
            self.some(0.6, self.sidebar),
        ]
        self.random.shuffle(columns)
        bottom = self.some(0.7, self.advert, self.footer)
        if self.random.random() < 0.15:
            last_row = self.random.choice([bottom, f"© {self.words(2, 8)}"])
            return f"<table><tr><td>{top}<tr><td>{columns[0]}<td>{columns[1]}<tr><td>{last_row}</table>"
        return self.wrapped(top + self.wrapped("".join(columns)) + bottom)

    def article(self) -> str:
        title = self.some(
            0.9,
            lambda: self.main(
                self.title_tag, self.words(2, 12) + self.random.choice(["", "", "."])
            ),
        )
        builders = (
            [self.paragraph] * 12
            + [self.heading] * 2
            + [self.bullets, self.table, self.quote, self.loose_text]
        )
        if "bare" not in self.styles:
            builders += [self.advert, self.related, self.form, self.comments]
        body = [
            self.paragraph,
            *self.random.choices(builders, k=self.random.choice([0, 1, 3, 6, 10, 16])),
        ]
        split = self.random.choice([len(body), len(body) // 2 + 1])
        first, rest = (
            self.wrapped("".join(builder() for builder in half))
            for half in (body[:split], body[split:])
        )
        return self.marked(
            "article", title + first + self.some(0.15, self.related) + rest
        )

    def paragraph(self) -> str:
        if self.random.random() < 0.2:
            prefix = self.words(3, 30)
            link_text = self.words(1, 6)
            suffix = self.sentence(1, 30)
            self.main_blocks.append(f"{prefix} {link_text} {suffix}")
            return f"<p>{prefix} <a href='/'>{link_text}</a> {suffix}</p>"
        return self.main(
            self.text_tag, self.sentence(1, self.random.choice([6, 40, 120, 120]))
        )

    def heading(self) -> str:
        return self.main("h2", self.words(1, 8)) + self.paragraph()

    def bullets(self) -> str:
        return (
            f"<ul>{self.times(2, 5, lambda: self.main('li', self.words(1, 12)))}</ul>"
        )

    def table(self) -> str:
        rows = self.times(
            1,
            4,
            lambda: f"<tr>{self.times(2, 3, lambda: self.main('td', self.words(1, 3)))}</tr>",
        )
        return f"<table>{rows}</table>"

    def quote(self) -> str:
        outer, inner = self.random.choice(
            [("blockquote", "p"), ("figure", "figcaption"), ("div", "pre")]
        )
        return f"<{outer}>{self.main(inner, self.sentence(3, 30))}</{outer}>"

    def loose_text(self) -> str:
        return self.main("div", self.sentence(10, 80))

    def header(self) -> str:
        tag = self.random.choice(["span", "p", "h1", "h2"])
        return self.marked(
            "header", f"<{tag}>{self.words(1, 5)}</{tag}>" + self.some(0.5, self.menu)
        )

    def menu(self) -> str:
        return self.marked("menu", self.links(1, 2))

    def notice(self) -> str:
        return self.marked(
            "notice",
            f"<p>{self.sentence(6, 30)} {self.some(0.4, lambda: self.link(1, 2))}</p>",
        )

    def advert(self) -> str:
        template = self.random.choice(["{}", "<p>{}</p>", "<a href='/'>{}</a>"])
        return self.marked("advert", template.format(self.sentence(2, 15)))

    def related(self) -> str:
        return self.marked("related", self.caption() + self.links(3, 10))

    def sidebar(self) -> str:
        return self.marked(
            "sidebar",
            f"{self.caption()}<p>{self.sentence(5, 50)}</p>{self.links(1, 5)}",
        )

    def form(self) -> str:
        return self.marked(
            "form",
            f"<p>{self.sentence(3, 15)}</p><label>{self.words(1, 2)}</label><input>",
        )

    def comments(self) -> str:
        def build_comment() -> str:
            tag = self.random.choice(
                ["div", "li"] + ["article"] * ("bare" not in self.styles)
            )
            author = self.random.choice(
                [f"<div>{self.link(1, 2)}</div>", self.words(1, 4), ""]
            )
            return f"<{tag}>{author}<p>{self.sentence(2, 60)}</p></{tag}>"

        return self.marked("comments", self.caption() + self.times(1, 7, build_comment))

    def footer(self) -> str:
        line = self.random.choice(["© ", ""]) + self.sentence(3, 20)
        return self.marked(
            "footer",
            self.some(0.5, self.menu) + self.random.choice([line, f"<p>{line}</p>"]),
        )

    def marked(self, section: str, inner_html: str) -> str:
        tag, class_name = _SECTION_MARKUP[section]
        start_tag = {"tag": tag, "class": f'div class="{class_name}"', "bare": "div"}[
            self.random.choice(self.styles)
        ]
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def caption(self) -> str:
        return self.some(0.6, lambda: f"<h3>{self.words(1, 3)}</h3>")

    def link(self, min_words: int, max_words: int) -> str:
        return f"<a href='/'>{self.words(min_words, max_words)}</a>"

    def links(self, min_words: int, max_words: int) -> str:
        outer, item = self.random.choice(
            [("<ul>{}</ul>", "<li>{}</li>"), ("<div>{}</div>", "{} | "), ("{}", "{} ")]
        )
        return outer.format(
            self.times(1, 7, lambda: item.format(self.link(min_words, max_words)))
        )

    def wrapped(self, inner_html: str) -> str:
        return f"<div>{inner_html}</div>" if self.random.random() < 0.3 else inner_html

    def some(self, probability: float, *builders) -> str:
        return "".join(
            builder() for builder in builders if self.random.random() < probability
        )

    def times(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def sentence(self, min_words: int, max_words: int) -> str:
        return self.words(min_words, max_words) + self.random.choice(
            [".", ".", ".", ".", "?", ""]
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"{self.random.getrandbits(20):x}"
            for _ in range(self.random.randint(min_words, max_words))
        )
