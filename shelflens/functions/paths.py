"""Column expressions for image store paths: file name, product ID and search eligibility."""

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_FOLDER = "all_images"
IMAGE_EXTENSION = ".jpg"
_PREFIX = IMAGE_FOLDER + "/"


def image_path(image_name: Column | str) -> Column:
    """Build the store path of a catalog image; null if the name is null."""
    return F.concat(F.lit(_PREFIX), image_name)


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def product_id_from_name(name: Column | str) -> Column:
    """Parse the text before the first dot as a product ID; null unless it is 1 to 18 ASCII digits."""
    return F.regexp_extract(name, r"\A([0-9]{1,18})(?:\.|\z)", 1).try_cast("bigint")


def product_id_from_path(path: Column | str) -> Column:
    """Parse the product ID from the file name of an image path."""
    return product_id_from_name(file_name(path))


def is_in_image_folder(path: str) -> Column:
    """Check whether the path is under the image folder, at any depth."""
    return F.col(path).startswith(_PREFIX)


def strip_image_folder(path: str) -> Column:
    """Strip the image folder prefix from a path under that folder."""
    return F.substr(path, F.lit(len(_PREFIX) + 1))


def is_image_name(name: Column) -> Column:
    """Check whether the name matches the glob ``*.jpg``: no directory part, not hidden, lowercase extension."""
    return name.endswith(IMAGE_EXTENSION) & ~name.startswith(".") & ~name.contains("/")


def is_top_level_image(path: str) -> Column:
    """Check whether the path is a ``*.jpg`` file directly in the image folder."""
    return is_in_image_folder(path) & is_image_name(strip_image_folder(path))


def is_unsafe_path(path: Column | str) -> Column:
    """Check whether a relative path has an empty, ``.`` or ``..`` segment, which could allow path traversal."""
    return F.regexp_like(path, F.lit(r"(?:\A|/)\.{0,2}(?:/|\z)"))
