"""String expressions for keywords and category names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from searchtide.schemas import MAX_TEXT_LENGTH


def sanitize_category(header: Column | str) -> Column:
    """Convert a header to the category name stored in the fact table by replacing ``/`` with ``_``."""
    return F.replace(header, F.lit("/"), F.lit("_"))


def has_overlong_text() -> Column:
    """Return whether the keyword or category exceeds the fact table's length limit. Never null."""
    max_length = F.greatest(F.length("keyword"), F.length("trend_type"), F.lit(0))
    return max_length > MAX_TEXT_LENGTH


def unwrap_legacy_keyword(stored: Column | str) -> Column:
    """Extract the keyword from a right-padded ``['text']`` or ``["text"]``, without unescaping it."""
    text = F.rtrim(stored)
    is_single_quoted = text.startswith("['") & text.endswith("']")
    is_double_quoted = text.startswith('["') & text.endswith('"]')
    is_wrapped = (is_single_quoted | is_double_quoted) & (F.length(text) >= 4)
    return F.when(is_wrapped, F.substring(text, 3, F.length(text) - 4)).otherwise(text)


def fold_spelling(keyword: Column | str) -> Column:
    """Normalize a keyword's case, Unicode form and whitespace, and strip its accents.

    Spark has no built-in Unicode decomposition, so that step runs in a pandas UDF. Apply this to distinct
    keywords rather than to every fact row.
    """

    def normalize_text(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text.lower())
        return "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )

    @F.pandas_udf(StringType())
    def normalize_text_udf(texts: pd.Series) -> pd.Series:
        return texts.map(normalize_text, na_action="ignore")

    normalized = F.translate(normalize_text_udf(keyword), "đ", "d")
    return F.trim(F.regexp_replace(normalized, r"\p{IsWhite_Space}+", " "))


def safe_folder_name(*columns: Column | str) -> Column:
    """Build a short ASCII folder name from arbitrary values, with a hash suffix to avoid collisions."""
    slug = F.regexp_replace(F.concat_ws(" ", *columns), "[^A-Za-z0-9]+", "_")
    return F.concat_ws(
        "-", F.left(slug, F.lit(60)), F.lower(F.hex(F.xxhash64(*columns)))
    )
