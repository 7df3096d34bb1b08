"""The standard tokenizer, as Spark column expressions.

A text becomes words in four steps, all JVM-side built-ins:

1. delete every ASCII punctuation character except the full stop (deleted,
   not replaced by a space, so "don't" becomes "dont" and "good." keeps its
   stop);
2. lower-case (Unicode rules, no locale);
3. split on the single space U+0020 only, the way Java's ``String.split``
   does: leading and inner empty tokens stay, trailing ones go, an empty
   string gives one empty token and an all-space string none; tabs and
   newlines stay inside tokens;
4. drop the stop words.

The empty token is a word like any other. A null text gives no tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII punctuation deleted from texts: all of it except the full stop.
PUNCTUATION = "!\"#$%&'()*+,-/:;<=>?@[\\]^_`{|}~"

# Words dropped after splitting.
STOP_WORDS = ("the", "was", "i", "a", "is")

# A character class matching one punctuation character. Every member is
# escaped, which both Java regular expressions and RE2 read literally.
PUNCTUATION_PATTERN = "[" + "".join("\\" + c for c in PUNCTUATION) + "]"


def strip_punctuation(text: Column) -> Column:
    """Delete ASCII punctuation other than the full stop."""
    return F.regexp_replace(text, F.lit(PUNCTUATION_PATTERN), F.lit(""))


def fold_case(text: Column) -> Column:
    """Lower-case a text."""
    return F.lower(text)


def split_words(text: Column) -> Column:
    """Split on single spaces with Java ``split`` semantics (see module doc)."""
    trimmed = F.rtrim(text)  # trims U+0020 only
    return (F.when(text == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def raw_tokens(text: Column) -> Column:
    """Tokens of a text before stop words are removed (null for null text)."""
    return split_words(fold_case(strip_punctuation(text)))


def is_stop_word(token: Column) -> Column:
    return token.isin(*STOP_WORDS)


def standard_tokens(text: Column) -> Column:
    """The standard tokens of a text as an array, stop words removed."""
    return F.filter(raw_tokens(text), lambda w: ~is_stop_word(w))


def explode_words(df: DataFrame, text_col: str, keep: list[str] | tuple[str, ...] = (),
                  word_col: str = "word") -> DataFrame:
    """One row per standard token occurrence of ``text_col``, with ``keep`` columns.

    The cleaned, lower-cased text is projected once before the explode:
    generator arguments get no common-subexpression elimination, so inlining
    it would run the punctuation pattern three times per text. Stop words are
    removed after the explode, as a plain filter that stays inside
    whole-stage code generation instead of an array lambda.
    """
    return explode_folded(fold_text(df, text_col, keep), keep, word_col)


def fold_text(df: DataFrame, text_col: str, keep: list[str] | tuple[str, ...] = (),
              folded_col: str = "_folded") -> DataFrame:
    """Project ``keep`` and the punctuation-free, lower-cased text (once per row)."""
    return df.select(*keep, fold_case(strip_punctuation(F.col(text_col))).alias(folded_col))


def explode_folded(df: DataFrame, keep: list[str] | tuple[str, ...] = (), word_col: str = "word",
                   folded_col: str = "_folded") -> DataFrame:
    """Explode a folded text (see ``fold_text``) into its standard words."""
    exploded = df.select(*keep, F.explode(split_words(F.col(folded_col))).alias(word_col))
    return exploded.where(~is_stop_word(F.col(word_col)))


def tokens_sql(text_sql: str) -> str:
    """The standard tokens of a text as a DuckDB list expression.

    Used by the reference SQL that tests the Spark plans.
    """
    pattern = PUNCTUATION_PATTERN.replace("'", "''")
    stripped = f"lower(regexp_replace({text_sql}, '{pattern}', '', 'g'))"
    stops = ", ".join(f"'{w}'" for w in STOP_WORDS)
    return (f"list_filter(CASE WHEN {stripped} = '' THEN ['']"
            f" WHEN rtrim({stripped}, ' ') = '' THEN []::VARCHAR[]"
            f" ELSE string_split(rtrim({stripped}, ' '), ' ') END,"
            f" lambda w: w NOT IN ({stops}))")
