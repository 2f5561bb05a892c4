"""The catalogue's English-Russian analysis chain as Spark column work.

Order of the chain: lower-case, split into word tokens, drop English stop words, Porter
stemming, removal of a trailing possessive, drop Russian stop words, Russian stemming.
Tokenising and the English stop filter run in the JVM; the stemming steps run once per
token in an Arrow-batched pandas UDF that remembers the tokens it has already seen.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cinesync.functions.stemmers import porter_stem, russian_stem

# A token is a maximal run of letters, combining marks, digits and '_'; an apostrophe
# (' or ’) followed by a letter stays inside the token.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+(?:['’]\p{L}[\p{L}\p{M}\p{Nd}_]*)*"

# English stop words of the analysis chain.
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their "
    "then there these they this to was will with"
).split()

# The Snowball Russian stop word list, in its published order.
RUSSIAN_STOP_WORDS = (
    "и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по "
    "только ее мне было вот от меня еще нет о из ему теперь когда даже ну вдруг ли если "
    "уже или ни быть был него до вас нибудь опять уж вам сказал ведь там потом себя "
    "ничего ей может они тут где есть надо ней для мы тебя их чем была сам чтоб без "
    "будто человек чего раз тоже себе под жизнь будет ж тогда кто этот говорил того "
    "потому этого какой совсем ним здесь этом один почти мой тем чтобы нее кажется "
    "сейчас были куда зачем сказать всех никогда сегодня можно при наконец два об "
    "другой хоть после над больше тот через эти нас про всего них какая много разве "
    "сказала три эту моя впрочем хорошо свою этой перед иногда лучше чуть том нельзя "
    "такой им более всегда конечно всю между"
).split()

_RUSSIAN_STOP = frozenset(RUSSIAN_STOP_WORDS)
_POSSESSIVES = ("'s", "’s")


def strip_possessive(token: str) -> str:
    """Remove a trailing 's or ’s."""
    for ending in _POSSESSIVES:
        if token.endswith(ending):
            return token[: -len(ending)]
    return token


def term_of(token: str) -> str | None:
    """The search term of a token that passed the English stop filter, or None when the
    token is a Russian stop word after the English steps."""
    english = strip_possessive(porter_stem(token))
    if english in _RUSSIAN_STOP:
        return None
    return russian_stem(english)


def stem_of(token: str) -> str:
    """The stems of a token: Porter, then the possessive, then the Russian stemmer."""
    return russian_stem(strip_possessive(porter_stem(token)))


def _memoised(fn):
    def apply(tokens: pd.Series) -> pd.Series:
        seen: dict[str, str | None] = {}

        def lookup(token):
            if token is None:
                return None
            if token not in seen:
                seen[token] = fn(token)
            return seen[token]

        return tokens.map(lookup)

    return apply


# Arrow-batched UDFs; each batch stems a repeated token only once.
term_udf = F.pandas_udf(_memoised(term_of), StringType())
stem_udf = F.pandas_udf(_memoised(stem_of), StringType())


def tokens_of(text: Column) -> Column:
    """Lower-cased word tokens of a text, as an array (empty for null text)."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0)),
                      F.array().cast("array<string>"))


def explode_tokens(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """One row per token of ``text_col``: the ``keep`` columns, ``position`` and ``token``."""
    return df.select(*keep, F.posexplode(tokens_of(F.col(text_col))).alias("position", "token"))


def is_stop_word(token: Column) -> Column:
    """True for tokens of either stop list (exact match on the lower-cased token)."""
    return token.isin(ENGLISH_STOP_WORDS) | token.isin(RUSSIAN_STOP_WORDS)


def spread(df: DataFrame, column: str) -> DataFrame:
    """Materialise a distinct table (a reliable checkpoint in the shared folder) and
    hash-partition it over every core before a Python step. Stemming straight off the
    aggregation that produced it measured about ten times slower."""
    fixed = df.checkpoint()
    return fixed.repartition(max(2, df.sparkSession.sparkContext.defaultParallelism * 2), column)


def analyse_tokens(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Apply the chain after tokenising: keep rows that survive, with their ``term``."""
    kept = tokens.where(~F.col(token_col).isin(ENGLISH_STOP_WORDS))
    return kept.withColumn("term", term_udf(F.col(token_col))).where(F.col("term").isNotNull())


# A worker remembers the terms of this many tokens, and counts the terms of this many texts at a time.
REMEMBERED_TOKENS, TEXTS_AT_ONCE = 1 << 17, 1000
_english_stop = frozenset(ENGLISH_STOP_WORDS)


@lru_cache(REMEMBERED_TOKENS)
def _analysed(token: str) -> str | None:
    return None if token in _english_stop else term_of(token)


def count_terms(tokens: pa.ListArray) -> pa.ListArray:
    """For each list of tokens, its terms in no order and how often each occurs."""
    flat = tokens.flatten().dictionary_encode()
    terms = pa.array([_analysed(token) for token in flat.dictionary.to_pylist()], pa.string()).dictionary_encode()
    codes = terms.indices.fill_null(-1).to_numpy(zero_copy_only=False)[flat.indices.to_numpy(zero_copy_only=False)]
    lists = np.repeat(np.arange(len(tokens)), tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    size = max(1, len(terms.dictionary))
    pairs, occurrences = np.unique((lists * size + codes)[codes >= 0], return_counts=True)
    starts = np.searchsorted(pairs, np.arange(len(tokens) + 1) * size).astype(np.int32)
    counted = pa.StructArray.from_arrays([terms.dictionary.take(pa.array(pairs % size)), pa.array(occurrences, pa.int64())],
                                         ["term", "occurrences"])
    return pa.ListArray.from_arrays(pa.array(starts), counted)


@F.arrow_udf(ArrayType(StructType([StructField("term", StringType()), StructField("occurrences", LongType())])))
def term_counts(tokens: pa.Array) -> pa.Array:
    """The terms of each list of tokens under the whole chain, with their counts."""
    parts = [count_terms(tokens.slice(at, TEXTS_AT_ONCE)) for at in range(0, len(tokens), TEXTS_AT_ONCE)]
    return pa.concat_arrays(parts or [count_terms(tokens)])
