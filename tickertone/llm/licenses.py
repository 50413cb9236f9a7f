"""Find licence notices in texts by ordered signature rules."""

from __future__ import annotations

import json
import os
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.frames import packed, unpacked

# Words are runs of digits, letters and non-ASCII characters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# No signature reaches over more words than this.
LONGEST = 40

# Phrases that always count, whatever else is found around them.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

RULES_FILE = os.path.join(os.path.dirname(__file__), "license_rules.txt")


class Rule(NamedTuple):
    """``keywords`` are the words that the pattern can begin with; only texts holding one are matched."""

    label: str
    certainty: float
    keywords: tuple[str, ...]
    pattern: str


def read_rules(path: str = RULES_FILE) -> list[Rule]:
    """Signature rules in order of priority, one a line: label, certainty, pattern."""
    rules = []
    with open(path, encoding="utf-8") as lines:
        for line in lines:
            if line.strip() and not line.startswith("#"):
                label, certainty, pattern = line.rstrip("\n").split(" ", 2)
                first = re.match(r"\(\?:([^()]+)\)|(\w+)", pattern)
                rules.append(Rule(label, float(certainty), tuple((first[1] or first[2]).split("|")), pattern))
    return rules


def _by_keyword(rules: list[Rule]) -> Column:
    """Map from keyword to its rules, each with its priority (0 is highest)."""
    found: dict[str, list[dict]] = {}
    for priority, rule in enumerate(rules):
        entry = {"priority": priority, "label": rule.label, "certainty": rule.certainty, "pattern": f"^(?:{rule.pattern})(?= |$)"}
        for keyword in rule.keywords:
            found.setdefault(keyword, []).append(entry)
    kind = "map<string, array<struct<priority: int, label: string, certainty: double, pattern: string>>>"
    return F.from_json(F.lit(json.dumps(found)), kind)


def _spots(words: Column, keywords: list[str]) -> Column:
    """Every place where one of ``keywords`` stands, with the words from there on as text."""
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(keywords))
    ahead = lambda i: F.array_join(F.slice(words, i + 1, LONGEST), " ")
    return F.transform(places, lambda i: F.struct(i.alias("start"), F.get(words, i).alias("keyword"), ahead(i).alias("ahead")))


def _places(spots: Column, phrase: str, label: str) -> Column:
    """Every place of a phrase."""
    found = F.filter(spots, lambda spot: F.startswith(F.concat(spot["ahead"], F.lit(" ")), F.lit(f"{phrase} ")))
    return F.transform(found, lambda spot: F.struct(F.lit(label).alias("label"), spot["start"].alias("start")))


def _hits(spots: Column, rules: Column) -> Column:
    """For every spot the rules that match there, and how far they reach."""

    def at(spot: Column) -> Column:
        reach = lambda rule: F.size(F.split(F.regexp_substr(spot["ahead"], rule["pattern"]), " "))
        matching = F.filter(F.element_at(rules, spot["keyword"]), lambda rule: F.rlike(spot["ahead"], rule["pattern"]))
        return F.transform(matching, lambda rule: F.struct(
            rule["label"].alias("label"), rule["certainty"].alias("certainty"), rule["priority"].alias("priority"),
            spot["start"].alias("start"), (spot["start"] + reach(rule)).alias("end"),
        ))

    return F.transform(spots, at)


def _unsuppressed(hits: Column) -> Column:
    """Hits that do not lie within one of higher priority.

    Every spot is a word of its own, so whatever reaches over a hit starts at
    its spot or at one of the ``LONGEST`` before.
    """

    def standing(at_spot: Column, i: Column) -> Column:
        first = F.greatest(i - LONGEST, F.lit(0))
        around = F.flatten(F.slice(hits, first + 1, i - first + 1))
        within = lambda hit: F.exists(around, lambda other: (other["priority"] < hit["priority"]) & (other["end"] >= hit["end"]))
        return F.filter(at_spot, lambda hit: ~within(hit))

    return F.flatten(F.transform(hits, standing))


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES, rules: list[Rule] | None = None) -> DataFrame:
    """Add the licence notices found in every text to the columns of ``docs``.

    ``n_words`` counts the text's words after lower-casing A-Z.  ``phrases_found``
    lists every place of a phrase (``label``, ``start``: its first word, counted
    from 0).  ``detections`` lists the rules' findings (``label``, ``certainty``,
    ``priority``, ``start``, ``end``: the word after the last).  Rules are tried
    only where one of their first words stands; a finding within one of higher
    priority is suppressed, phrases never are.  Input columns of these names are
    replaced.  A null or empty text has no words and no findings; repeated rows
    stay repeated; an empty table gives no rows.
    """
    rules = read_rules() if rules is None else rules
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords} | {phrase.split()[0] for phrase in phrases})
    # Lower-casing other letters than A-Z changes neither the number of words nor the words of a phrase.
    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    rows = packed(docs, words=F.filter(F.split(text, SEPARATOR), lambda word: word != ""))
    hit = F.arrays_overlap("words", F.array(*[F.lit(keyword) for keyword in keywords]))
    rows = rows.select("row", F.size("words").cast("long").alias("n_words"), F.when(hit, _spots(F.col("words"), keywords)).alias("spots"))
    places = [_places(F.col("spots"), phrase, label) for phrase, label in phrases.items()] or [F.array()]
    rows = rows.select("row", "n_words", F.concat(*places).alias("places"), _hits(F.col("spots"), _by_keyword(rules)).alias("hits"))
    found = {"phrases_found": F.col("places"), "detections": _unsuppressed(F.col("hits"))}
    return unpacked(rows, docs.columns, n_words=F.col("n_words"), **{name: F.coalesce(value, F.array()) for name, value in found.items()})
