"""Tokenizers for full-text match, as regular expressions run inside the JVM.

A text is lower-cased; then, left to right, each Han character is one token and
each maximal run of other letters and digits is one token.  Everything else
separates tokens.  The dictionary form first tries listed words, longest first,
and stops a letter run where a listed word begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# one Han character, or a run of letters and digits that are not Han
HAN = r"\p{IsHan}"
WORD_CHAR = r"[\p{L}\p{N}&&[^\p{IsHan}]]"
TOKEN_PATTERN = HAN + "|" + WORD_CHAR + "+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of tokens of a text; NULL for NULL text, empty when token-less."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def dictionary_pattern(words: Column) -> Column:
    """Pattern of the dictionary tokenizer for a text in which just these lower-cased ``words`` of the list occur.

    The words, longest first, are quoted and tried before a Han character; a letter run may not cross the start of a
    word.  Words that do not occur in a text cannot change its tokens, so a pattern stays short however long the list.
    """
    quoted = F.transform(words, lambda w: F.concat(F.lit(r"\Q"), F.replace(w, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    ordered = F.array_sort(quoted, lambda a, b: F.length(b) - F.length(a))
    any_word = F.concat_ws("|", ordered)
    return F.when(F.size(words) > 0, F.concat(
        F.lit("(?:"), any_word, F.lit(f")|{HAN}|(?:(?!(?:"), any_word, F.lit(f")){WORD_CHAR})+"))).otherwise(TOKEN_PATTERN)


def dictionary_tokens(texts: DataFrame, words: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct non-null texts of the column ``text`` with their ``tokens`` under a word list of any length.

    Each place of a text is looked up in the list once for every length that its words have, by a join that Spark
    plans by the size of the list.
    """
    listed = words.select(F.lower(word_col).alias("word")).where(F.length("word") > 0).distinct()
    lengths = listed.agg(F.collect_set(F.length("word"))).scalar()
    texts = texts.select("text").where(F.col("text").isNotNull()).distinct()
    low = F.lower("text")
    places = (texts.where(F.length("text") > 0).select("text", F.explode(F.sequence(F.lit(1), F.length(low))).alias("at"))
              .select("text", "at", F.explode(lengths).alias("n")).where(F.col("at") + F.col("n") <= F.length(low) + 1))
    found = (places.select("text", F.substring(low, F.col("at"), F.col("n")).alias("word")).join(listed, "word")
             .groupBy("text").agg(F.collect_set("word").alias("words")))
    pattern = dictionary_pattern(F.coalesce("words", F.array().cast("array<string>")))
    return texts.join(found, "text", "left").select("text", F.regexp_extract_all(low, pattern, F.lit(0)).alias("tokens"))
