"""License statements in texts: ordered signature rules, with overlapping detections resolved.

Everything is one projection of SQL functions over the rows, so nothing is shuffled. A text becomes its
lower-case words parted by single spaces. Few texts hold an anchor; only those are searched, and only by
the rules whose keyword they hold. A detection falls if another one of at least its priority covers all
of its words; of equal places, the higher priority and then the earlier rule stays.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.license_rules import ANCHORS, Rule, license_rules

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE = "struct<label:string,priority:int,sure:double,keyword:string,regex:string,place:int,n_words:int>"
_SPAN = "struct<label:string,priority:int,sure:double,place:int,first_word:int,end_word:int>"


def _constant(rules: list[dict]) -> Column:
    return F.from_json(F.lit(json.dumps(rules)), f"array<{_RULE}>")


def _lower_case(text: Column) -> Column:
    """Lower-case text, in which A to Z alone give the letters a to z: the Kelvin sign must not become a k."""
    return F.lower(F.replace(text, F.lit("\u212A"), F.lit("\u0137")))


def _holds(text: Column, parts: Iterable[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.contains(text, F.lit(part)) for part in parts], F.lit(False))


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(words: Column, rules: Column) -> Column:
    """Every place where a rule matches, as an array of spans of word numbers."""
    regex = lambda rule: F.concat(F.lit("(?<= )(?:"), rule["regex"], F.lit(")(?= )"))
    tried = F.transform(F.filter(rules, lambda rule: F.contains(words, rule["keyword"])),
                        lambda rule: F.struct(rule.alias("rule"), F.regexp_extract_all(words, regex(rule), F.lit(0)).alias("found")))

    def spans(hit: Column) -> Column:
        # The text between matches tells how many words lie before each of them.
        rule, parts = hit["rule"], F.split(words, regex(hit["rule"]), -1)
        steps = F.zip_with(hit["found"], F.slice(parts, 1, F.size(hit["found"])),
                           lambda match, before: F.struct(_spaces(before).alias("before"), _spaces(match).alias("inner")))
        start = F.struct(F.lit(-1).alias("at"), F.from_json(F.lit("[]"), f"array<{_SPAN}>").alias("spans"))

        def add(done: Column, step: Column) -> Column:
            first = done["at"] + step["before"]
            length = F.when(rule["n_words"] > 0, rule["n_words"]).otherwise(step["inner"] + 1)
            span = F.struct(rule["label"].alias("label"), rule["priority"].alias("priority"), rule["sure"].alias("sure"),
                            rule["place"].alias("place"), first.alias("first_word"), (first + length).alias("end_word"))
            return F.struct((first + step["inner"]).alias("at"), F.array_append(done["spans"], span).alias("spans"))

        return F.aggregate(steps, start, add, lambda done: done["spans"])

    return F.flatten(F.transform(F.filter(tried, lambda hit: F.size(hit["found"]) > 0), spans))


def _resolved(spans: Column, priorities: int) -> Column:
    """The spans that none of at least their priority covers, in the order of their first words."""
    ordered = F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["first_word"], -s["end_word"], -s["priority"], s["place"], s.alias("span")))),
        lambda s: s["span"])
    # ends[p] is the furthest end so far of the spans whose priority is at least p + 1.
    start = F.struct(F.array_repeat(F.lit(-1), priorities).alias("ends"), F.from_json(F.lit("[]"), f"array<{_SPAN}>").alias("kept"))

    def add(done: Column, span: Column) -> Column:
        covered = F.element_at(done["ends"], span["priority"]) >= span["end_word"]
        ends = F.transform(done["ends"], lambda end, p: F.when(p < span["priority"], F.greatest(end, span["end_word"])).otherwise(end))
        return F.struct(ends.alias("ends"), F.when(covered, done["kept"]).otherwise(F.array_append(done["kept"], span)).alias("kept"))

    return F.aggregate(ordered, start, add, lambda done: done["kept"])


def scan_licenses(docs: DataFrame, phrases: dict[str, str], rules: list[Rule] | None = None) -> DataFrame:
    """(doc_id, n_words, phrases, licenses) for each row of ``docs`` (doc_id, text).

    ``phrases`` maps phrases of lower-case words to labels. The column of that name lists all their places,
    overlapping ones too; ``licenses`` lists the detections of the rules that stay. Both are arrays of
    (label, priority, sure, place, first_word, end_word), where words count from 0, the end is exclusive and
    ``place`` is the number of the phrase or rule. Rows with null, empty or wordless texts have no words and
    empty arrays. Repeated rows each get their own result, other columns are left out, an empty table gives none.
    """
    rules = license_rules() if rules is None else rules
    known = _constant([dict(rule._asdict(), place=k, n_words=0) for k, rule in enumerate(rules)])
    said = []
    for k, (phrase, label) in enumerate(phrases.items()):
        first, *rest = phrase.split(" ")
        # Only the first word is consumed, so that places may overlap.
        regex = first + (f"(?= {' '.join(rest)} )" if rest else "")
        said.append(dict(label=label, priority=1, sure=0.7, keyword=phrase, regex=regex, place=k, n_words=1 + len(rest)))
    lower = F.concat(F.lit(" "), _lower_case(F.coalesce("text", F.lit(""))), F.lit(" "))
    words = docs.select("doc_id", F.regexp_replace(lower, _NO_WORD, " ").alias("words"))
    text, nothing = F.col("words"), F.from_json(F.lit("[]"), f"array<{_SPAN}>")
    return words.select(
        "doc_id", (_spaces(text) - 1).cast("long").alias("n_words"),
        F.when(_holds(text, phrases), _detections(text, _constant(said))).otherwise(nothing).alias("phrases"),
        F.when(_holds(text, ANCHORS), _resolved(_detections(text, known), max((r.priority for r in rules), default=1)))
        .otherwise(nothing).alias("licenses"))
