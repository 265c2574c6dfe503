"""License detection by ordered signature rules.

A rule is a regular expression over a text's normalised words, with a label, a
priority and a keyword.  A text is only matched against the rules of a family
whose keyword it holds.  Where detections overlap, one that lies within
another's interval is dropped, unless it is of a higher priority; of equal
intervals the rule listed first stays.  Base phrases are always kept.

Words are the runs of digits, letters a-z (A-Z lower-cased) and characters
beyond ASCII.  Only DataFrame functions are used.  A null or empty text has no
words and no detections, equal texts have equal results, other columns are not
read, and an empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.license_rules import CLAUSES, IDENTIFIERS, NAMES, lines_of

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that always count, wherever their words stand one after another.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Rule(NamedTuple):
    label: str
    pattern: str
    priority: int


# Families: the keyword that a text must hold, and its rules in order.  In the patterns a space stands between
# words, "license" in either spelling is written LICENSE, and priority 2 marks wording that names an exact license.
LICENSE = "licen[sc]e"
FAMILIES: dict[str, list[tuple[str, str, int]]] = {
    "gpl": [
        ("agpl-{v}", "a ?gpl ?(?:v ?|version )?{v}", 2), ("lgpl-{v}", "l ?gpl ?(?:v ?|version )?{v}", 2),
        ("gpl-{v}", "gpl ?(?:v ?|version )?{v}", 2), ("agpl", "agpl", 1), ("lgpl", "lgpl", 1), ("gpl", "gpl", 1),
    ],
    "general public": [
        ("agpl-{v}", "affero general public LICENSE (?:as published by the free software foundation )?(?:either )?(?:v ?|version ){v}", 2),
        ("lgpl-{v}", "(?:lesser|library) general public LICENSE (?:as published by the free software foundation )?(?:either )?(?:v ?|version ){v}", 2),
        ("gpl-{v}", "general public LICENSE (?:as published by the free software foundation )?(?:either )?(?:v ?|version ){v}", 2),
        ("agpl", "affero general public LICENSE", 1), ("lgpl", "(?:lesser|library) general public LICENSE", 1),
        ("gpl", "general public LICENSE", 1),
    ],
    "apache": [
        ("apache-{v}", "apache (?:software )?LICENSE (?:v ?|version )?{v}", 2), ("apache-{v}", "apache (?:v ?|version )?{v} LICENSE", 2),
        ("apache-2", "apache (?:v ?|version )?2 0(?! (?:[0-9]|server|web|http))", 2), ("apache-1.1", "LICENSE (?:identifier )?apache 1 1", 2),
        ("apache-{v}", "apache org LICENSEs LICENSE {v}", 2), ("apache", "apache (?:software )?LICENSE", 1),
    ],
    "mit": [
        ("mit", "(?:under|with|by) the (?:terms of the )?mit LICENSE", 2), ("mit", "LICENSE mit", 2),
        ("mit", "mit LICENSEd?", 1), ("mit", "spdx LICENSE identifier mit", 2),
    ],
    "permission is hereby granted": [
        ("mit", "permission is hereby granted free of charge to any person obtaining a copy", 2),
    ],
    "except as contained in this notice": [("x11", "except as contained in this notice the names? of", 2)],
    "permission to use": [
        ("isc", "permission to use copy modify and (?:or )?distribute this software for any purpose", 2),
        ("hpnd", "permission to use copy modify and distribute this software and its documentation", 2),
    ],
    "redistribution": [
        ("bsd", "redistribution and use in source and binary forms", 1),
    ],
    "bsd": [
        ("bsd-{v}-clause", "bsd {v} clause", 2), ("bsd-{v}-clause", "{v} clause bsd", 2),
        ("bsd", "bsd (?:style )?LICENSE", 1),
    ],
    "mozilla": [("mpl-{v}", "mozilla public LICENSE (?:v ?|version )?{v}", 2), ("mpl", "mozilla public LICENSE", 1)],
    "mpl": [("mpl-{v}", "mpl ?(?:v ?|version )?{v}", 2)],
    "eclipse": [("epl-{v}", "eclipse public LICENSE (?:v ?|version )?{v}", 2), ("epl", "eclipse public LICENSE", 1)],
    "european union": [("eupl-{v}", "european union public licence (?:v ?|version )?{v}", 2),
                       ("eupl", "european union public licence", 1)],
    "cc": [
        ("cc-by-nc-nd-{v}", "cc by nc nd {v}", 4), ("cc-by-nc-sa-{v}", "cc by nc sa {v}", 4),
        ("cc-by-nc-{v}", "cc by nc {v}", 3), ("cc-by-nd-{v}", "cc by nd {v}", 3), ("cc-by-sa-{v}", "cc by sa {v}", 3),
        ("cc-by-{v}", "cc by {v}", 2), ("cc-by-nc-nd", "cc by nc nd", 3), ("cc-by-nc-sa", "cc by nc sa", 3),
        ("cc-by-nc", "cc by nc", 2), ("cc-by-nd", "cc by nd", 2), ("cc-by-sa", "cc by sa", 2), ("cc-by", "cc by", 1),
        ("cc0", "cc ?0", 2),
    ],
    "creative commons": [
        ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?", 3),
        ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike", 3),
        ("cc-by-nc", "creative commons attribution non ?commercial", 2),
        ("cc-by-sa", "creative commons attribution share ?alike", 2),
        ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s?", 2),
        ("cc-by", "creative commons attribution", 1), ("cc0", "creative commons zero", 2), ("cc", "creative commons", 0),
    ],
    "creativecommons": [("cc-by-{k}", "creativecommons org LICENSEs by {k}", 2), ("cc-by", "creativecommons org LICENSEs by", 1),
                        ("cc0", "creativecommons org publicdomain zero", 2)],
    "public domain": [("unlicense", "free and unencumbered software released into the public domain", 2),
                      ("public-domain", "(?:released|dedicated|placed) (?:in|into|to) the public domain", 1)],
    "unlicense": [("unlicense", "(?:the )?unlicense", 1)],
    "wtfpl": [("wtfpl", "wtfpl", 1)],
    "zlib": [("zlib", "zlib (?:libpng )?LICENSE", 1)],
    "boost": [("bsl-{v}", "boost software LICENSE (?:v ?|version )?{v}", 2), ("bsl", "boost software LICENSE", 1)],
    "artistic": [("artistic-{v}", "artistic LICENSE (?:v ?|version )?{v}", 2), ("artistic", "artistic LICENSE", 1)],
    "python software": [("psf", "python software foundation LICENSE", 1)],
    "openssl": [("openssl", "openssl LICENSE", 1)],
    "open font": [("ofl-{v}", "(?:sil )?open font LICENSE (?:v ?|version )?{v}", 2), ("ofl", "open font LICENSE", 1)],
    "open database": [("odbl", "open database LICENSE", 1)],
    "open data commons": [("odc-by", "open data commons attribution LICENSE", 2), ("pddl", "open data commons public domain", 2)],
    "common development": [("cddl-{v}", "common development and distribution LICENSE (?:v ?|version )?{v}", 2),
                           ("cddl", "common development and distribution LICENSE", 1)],
    "all rights reserved": [("all-rights-reserved", "all rights reserved", 1)],
    "proprietary": [("proprietary", "proprietary (?:and confidential|LICENSE)", 1)],
    "licen": lines_of(NAMES, 2) + lines_of(IDENTIFIERS, 2, "LICENSEd? (?:identifier |under (?:the )?)?"),
    "software": lines_of(CLAUSES, 3),
}
#: Versions that the families' ``{v}`` stands for, and the clause kinds of ``{k}``; a family has one rule for each.
VERSIONS = {
    "gpl": "1 2 2.1 3", "general public": "1 2 2.1 3", "apache": "1.0 1.1 2",
    "bsd": "0 1 2 3 4", "mozilla": "1.0 1.1 2", "mpl": "1.0 1.1 2", "eclipse": "1 2", "european union": "1.0 1.1 1.2",
    "cc": "1.0 2.0 2.5 3.0 4.0", "boost": "1", "artistic": "1 2", "open font": "1.0 1.1", "common development": "1.0 1.1",
}
KINDS = "nc nd sa nc-nd nc-sa"
#: Keywords that also count within a word, as in "lgpl"; the others must begin one.
WITHIN_WORDS = {"gpl"}


def rules_of(keyword: str) -> list[Rule]:
    """The family's rules in order, one for each version or kind that it names."""
    rules = []
    for label, pattern, priority in FAMILIES[keyword]:
        pattern = pattern.replace("LICENSE", LICENSE)
        slot = next((s for s in ("{v}", "{k}") if s in pattern), None)
        for value in (VERSIONS[keyword] if slot == "{v}" else KINDS).split() if slot else [""]:
            words = value.replace(".", " ").replace("-", " ")
            if slot == "{v}" and (value.endswith(".0") or "." not in value):
                words = words.split()[0] + "(?: 0)?"  # "2" and "2.0" are one version
            rules.append(Rule(label.replace(slot or "\0", value), pattern.replace(slot or "\0", words), priority))
    return rules


def rule_table() -> Column:
    """All rules as one constant array, in order."""
    rules = [{"keyword": k, "rank": 0, **r._asdict()} for k in FAMILIES for r in rules_of(k)]
    for rank, rule in enumerate(rules):
        rule["rank"] = rank
    return F.from_json(F.lit(json.dumps(rules)),
                       "array<struct<keyword: string, label: string, pattern: string, priority: int, rank: int>>")


def spaces(text: Column) -> Column:
    return (F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def keywords_in(words: Column) -> Column:
    return F.array_compact(F.array(*(
        F.when(F.contains(words, F.lit(k if k in WITHIN_WORDS else f" {k}")), F.lit(k)) for k in FAMILIES)))


STEPS = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out only once, however often it is named there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, zero: Column, add: Callable[[Column, Column], Column]) -> Column:
    """The results of ``add`` after each item.

    They are gathered ``STEPS`` at a time, as adding one item to an array copies the array.
    """
    def next_steps(done: Column, start: Column) -> Column:
        steps = F.aggregate(F.slice(items, start, STEPS), F.slice(done, -1, 1), lambda some, x: F.concat(
            some, F.array(add(F.element_at(some, -1), x))))
        return F.concat(done, F.slice(steps, 2, STEPS))

    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(STEPS))
    return F.slice(F.aggregate(starts, F.array(zero), next_steps), F.lit(2), F.greatest(F.size(items), F.lit(0)))


def detections(words: Column, keywords: Column) -> Column:
    """Array of (start, end, label, priority, rank) of every rule's matches, in characters of ``words``."""
    rules = F.filter(rule_table(), lambda r: F.array_contains(keywords, r.keyword))

    def matches(r: Column) -> Column:
        # cut the text before every match: the parts' lengths add up to the places
        return once(F.split(words, F.concat(F.lit("(?<=.)(?= (?:"), r.pattern, F.lit(") )"))), lambda parts: found_in(parts, r))

    def found_in(parts: Column, r: Column) -> Column:
        ends = running(parts, F.lit(0), lambda end, p: end + F.char_length(p))
        hits = F.zip_with(parts, ends, lambda p, end: F.struct(
            (end - F.char_length(p)).alias("start"), F.char_length(F.call_function(
                "regexp_extract", F.concat(p, F.lit(" ")), F.concat(F.lit("^ (?:"), r.pattern, F.lit(")(?= )")), F.lit(0))).alias("size")))
        return F.transform(F.filter(hits, lambda h: h.size > 0), lambda h: F.struct(
            h.start.alias("start"), (h.start + h.size).alias("end"), r.label.alias("label"),
            r.priority.alias("priority"), r["rank"].alias("rank")))

    hit = F.filter(rules, lambda r: F.rlike(words, F.concat(F.lit(" (?:"), r.pattern, F.lit(") "))))
    return F.flatten(F.transform(hit, matches))


PRIORITIES = 5


def unsuppressed(found: Column) -> Column:
    """Without the detections that lie inside another of at least their priority; the first of equal ones stays.

    In order of start, and of length from the longest, one that holds another comes before it.  So it is enough to carry
    along how far those of each priority or a higher one have reached.
    """
    def reach(state: Column, ordered: Column) -> Column:
        x = ordered.x
        further = F.transform(state.reach, lambda end, p: F.when(x.priority >= p, F.greatest(end, x.end)).otherwise(end))
        return F.struct((x.end > F.get(state.reach, x.priority)).alias("stays"), further.alias("reach"))

    def keep(ordered: Column) -> Column:
        start = F.struct(F.lit(False).alias("stays"), F.array_repeat(F.lit(-1), PRIORITIES).alias("reach"))
        pairs = F.zip_with(ordered, running(ordered, start, reach), lambda o, s: F.struct(o.x.alias("x"), s.stays.alias("stays")))
        return F.transform(F.filter(pairs, lambda p: p.stays), lambda p: p.x)

    return once(F.sort_array(F.transform(found, lambda x: F.struct(
        x.start.alias("start"), (-x.end).alias("a"), (-x.priority).alias("b"), x["rank"].alias("c"), x.alias("x")))), keep)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: n_words, the base phrases' places, labels, a score, and the detections."""
    words = F.concat(F.lit(" "), F.btrim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), NOT_WORD, " ")),
                     F.lit(" "))
    # explode() of one value keeps the optimiser from working the words out again wherever they are used
    out = docs.select("doc_id", F.explode(F.array(words)).alias("words")).withColumn(
        "n_words", F.when(F.col("words") == "  ", F.lit(0).cast("long")).otherwise(spaces(F.col("words")) - 1))
    w = F.col("words")
    for i, phrase in enumerate(BASE_PHRASES):
        parts = F.when(F.contains(w, F.lit(f" {phrase} ")), F.split(w, f" {phrase}(?= )"))
        out = out.withColumn(f"_p{i}", F.when(parts.isNotNull(), F.struct(
            (F.size(parts) - 1).cast("long").alias("n"), spaces(F.get(parts, F.lit(0))).alias("first"),
            (F.col("n_words") - spaces(F.element_at(parts, -1)) + 1 - len(phrase.split())).alias("last"))))
    places = [F.col(f"_p{i}") for i in range(len(BASE_PHRASES))]
    base = F.array_compact(F.array(*(F.when(p.isNotNull(), F.lit(label)) for p, label in zip(places, BASE_PHRASES.values()))))
    out = (out.withColumn("_base", base)
           .withColumn("_keywords", F.explode(F.array(keywords_in(w))))
           .withColumn("detections", F.explode(F.array(F.when(
               F.size("_keywords") > 0, detections(w, F.col("_keywords"))))))
           .withColumn("detections", unsuppressed(F.col("detections")))
           .withColumn("_labels", F.coalesce(F.transform("detections", lambda d: d.label), F.array().cast("array<string>"))))
    best = F.coalesce(F.array_max(F.transform("detections", lambda d: d.priority)), F.lit(-1))
    return out.select(
        "doc_id", "n_words", sum((F.coalesce(p.n, F.lit(0)) for p in places), F.lit(0)).cast("long").alias("n_base"),
        F.least(*(p.first for p in places)).alias("first_word"), F.greatest(*(p.last for p in places)).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("_base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("_base", "_labels")), ",").alias("labels"),
        F.when(F.size("_base") > 0, 1.0).otherwise(F.least(F.lit(1.0), (best + 1) / 4)).alias("score"), "detections")


def license_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan all documents for license statements."""
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("detections")
