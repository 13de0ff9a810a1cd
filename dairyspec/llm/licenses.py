"""Scan documents for licence statements with ordered signature rules.

The scan is one pass without a shuffle.  A document's words are intersected with the rules'
keywords, and only rules whose keyword occurs run their regular expression on it.  Detections
inside a longer detection are suppressed; of equal ones the rule with the better priority stays.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dairyspec.llm.license_rules import license_rules
from dairyspec.llm.text import plain_words

# Phrases that always count, whatever else the rules find around them.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SPANS = "array<struct<start:int,stop:int,priority:int,label:string>>"

PART = 128


def _gathered(items: Column, start: dict[str, int], step: Callable[[Column, Column], Column], gathered: str) -> Column:
    """``aggregate`` over ``items`` for a state of numbers and an array of spans that grows.

    Each addition copies the array, so it is gathered in short parts that are joined at the end.
    """
    def state_of(state: Column, array: Column) -> Column:
        return F.struct(*[state[name].alias(name) for name in start], array.alias(gathered))

    def add(state: Column, part: Column) -> Column:
        done = F.aggregate(part, state_of(state, F.array().cast(SPANS)), step)
        return F.element_at(F.transform(F.array(done), lambda d: state_of(d, F.array_append(state[gathered], d[gathered]))), 1)

    def cut(every: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(every) / PART).cast("int")), lambda k: F.slice(every, k * PART + 1, PART))

    first = F.struct(*[F.lit(value).alias(name) for name, value in start.items()], F.array().cast(f"array<{SPANS}>").alias(gathered))
    return F.aggregate(F.element_at(F.transform(F.array(items), cut), 1), first, add, lambda state: state_of(state, F.flatten(state[gathered])))


def _spans(text: Column, pattern: Column, priority: Column, label: Column) -> Column:
    """Character spans of all matches, from the lengths of the matches and the text between them."""
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                        lambda between, match: F.struct(F.length(between).alias("gap"), F.length(match).alias("run")))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        stop = start + piece["run"]
        span = F.struct(start.alias("start"), stop.alias("stop"), priority.alias("priority"), label.alias("label"))
        return F.when(piece["run"].isNull(), state).otherwise(
            F.struct(stop.alias("at"), F.array_append(state["spans"], span).alias("spans")))

    return _gathered(pieces, {"at": 0}, step, "spans")["spans"]


def _resolve(spans: Column) -> Column:
    """Drop spans that lie inside another; a span equal to one of better priority goes too."""
    longest_first = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["stop"]).alias("minus_stop"), s["priority"].alias("priority"),
        s["label"].alias("label"))))

    def step(state: Column, s: Column) -> Column:
        stop = -s["minus_stop"]
        span = F.struct(s["start"].alias("start"), stop.alias("stop"), s["priority"].alias("priority"),
                        s["label"].alias("label"))
        covered = state["covered"] + stop - F.greatest(s["start"], state["reach"])
        return F.when(stop <= state["reach"], state).otherwise(F.struct(
            stop.alias("reach"), covered.alias("covered"), F.array_append(state["kept"], span).alias("kept")))

    return _gathered(longest_first, {"reach": 0, "covered": 0}, step, "kept")


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``words``, ``normalized``, ``base`` and ``found``.

    ``base`` has the spans of the base phrases, ``found`` the resolved detections (``kept``)
    and the characters they cover.  Spans are character offsets into ``normalized``, the
    lower-cased words with one blank before and after each.  All three are null where no
    keyword occurs.  Null and empty texts have no words; repeated rows are scanned each.
    """
    rules = license_rules()
    keywords = sorted({rule["keyword"] for rule in rules} | {"license", "cc"})  # one of the two is in every base phrase
    table = F.from_json(F.lit(json.dumps(rules)), "array<struct<priority:int,label:string,keyword:string,pattern:string>>")
    text = F.col("normalized")
    base = F.flatten(F.array(*[
        _spans(text, F.lit(rf"(?<= ){phrase}(?= )"), F.lit(0), F.lit(label)) for phrase, label in BASE_PHRASES.items()]))
    tried = F.filter(table, lambda rule: F.array_contains("keywords", rule["keyword"]))
    spans = F.flatten(F.transform(tried, lambda rule: _spans(text, rule["pattern"], rule["priority"], rule["label"])))
    found = F.col("normalized").isNotNull()
    return (
        docs.select(F.col(id_col).alias("doc_id"), plain_words(F.col(text_col)).alias("words"))
        .withColumn("keywords", F.array_intersect("words", F.array(*map(F.lit, keywords))))
        .withColumn("normalized", F.when(F.size("keywords") > 0, F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))))
        .select("doc_id", "words", "normalized", F.when(found, base).alias("base"),
                F.when(found, _resolve(spans)).alias("found")))


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence labels per document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of base phrases), ``first_word`` and
    ``last_word`` (their first and last start, in words from 0), ``base_labels``, ``labels``
    (with those of the rules; both sorted and joined by commas) and ``score``, the share of the
    text that licence statements cover.  Documents without any have zeros, nulls and empty labels.
    """
    starts = F.transform("base", lambda s: s["start"])

    def words_before(start: Column) -> Column:
        """Blanks up to a place, less the leading one.  Only asked of two places: each reads the text up to there."""
        return (start - F.length(F.translate(F.substring("normalized", F.lit(1), start), " ", ""))).cast("long") - 1

    base_labels = F.coalesce(F.array_distinct(F.transform("base", lambda s: s["label"])), F.array().cast("array<string>"))
    labels = F.coalesce(F.transform("found.kept", lambda s: s["label"]), F.array().cast("array<string>"))
    return (
        find_licenses(docs, id_col, text_col)
        .withColumn("starts", starts)
        .select("doc_id", F.size("words").cast("long").alias("n_words"),
                F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
                words_before(F.array_min("starts")).alias("first_word"), words_before(F.array_max("starts")).alias("last_word"),
                F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
                F.array_join(F.sort_array(F.array_union(base_labels, labels)), ",").alias("labels"),
                F.coalesce(F.col("found.covered") / F.length("normalized"), F.lit(0.0)).alias("score")))
