"""DuckDB expressions and common table expressions shared by the jobs' SQL statements."""


def normalize_text(value: str) -> str:
    return f"nullif(translate(trim({value}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"


def file_name(path: str) -> str:
    return f"string_split({path}, '/')[-1]"


def product_of_name(name: str) -> str:
    stem = f"split_part({name}, '.', 1)"
    return f"CASE WHEN regexp_full_match({stem}, '[0-9]{{1,18}}') THEN try_cast({stem} AS BIGINT) END"


def product_of_path(path: str) -> str:
    return product_of_name(file_name(path))


def is_indexable_path(path: str) -> str:
    return f"regexp_full_match({path}, 'all_images/[^./][^/]*[.]jpg')"


def score(left: str, right: str) -> str:
    """Return SQL for the cosine similarity of two rows, each with a `vector` and its L2 norm in `length`."""
    cosine = f"list_inner_product({left}.vector, {right}.vector) / nullif({left}.length * {right}.length, 0)"
    return f"(coalesce(round({cosine}, 6), 0) + 0.0::DOUBLE)"


IS_VALID_VECTOR = "coalesce(len(embedding) = 128 AND len(list_filter(embedding, lambda x: isfinite(x))) = 128, false)"

_VECTOR_AND_NORM = """
    embedding::DOUBLE[] AS vector, sqrt(list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x))) AS length"""

CORPUS = f"""corpus AS MATERIALIZED (
    SELECT DISTINCT ON (path) path, {_VECTOR_AND_NORM} FROM image_vectors WHERE {IS_VALID_VECTOR})"""

QUERIES = f"""queries AS MATERIALIZED (
    SELECT query_id, top_k, {_VECTOR_AND_NORM} FROM query_vectors WHERE {IS_VALID_VECTOR})"""

SCORED = f"""{CORPUS}, {QUERIES},
scored AS (SELECT query_id, top_k, path, {score("q", "c")} AS score FROM queries q, corpus c)"""

RANK = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, path)::INTEGER"

CURRENT_ROWS = """current_rows AS (
    SELECT * FROM product_catalog WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no DESC) = 1)"""

LATEST_STATUS = """latest_status AS (
    SELECT * FROM product_status WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY week_no DESC NULLS LAST, report_no DESC) = 1)"""

PRODUCTS = f"""{CORPUS}, {CURRENT_ROWS},
products AS MATERIALIZED (SELECT * FROM current_rows JOIN corpus ON path = 'all_images/' || image)"""

INFORMATION = """{
    'Gender': gender, 'Category': category, 'SubCategory': sub_category, 'ProductType': product_type,
    'Color': colour, 'Usage': usage_type, 'ProductTitle': product_title}"""


def status_list_aggregates(order_by: str) -> str:
    """Return SQL for the five ordered list aggregates over product_status."""
    columns = ["week_no", "units_sold", "units_onhand", "status", "oos"]
    return ", ".join(
        f"list({column} ORDER BY {order_by}) AS {column}" for column in columns
    )
