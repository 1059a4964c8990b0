"""Licence scan by digests of canonical text.

Case, punctuation, copyright lines and spellings that mean the same are
levelled, and what remains of a whole text is hashed and looked up among the
digests of known licences. So is each whole line, since short notices such as
"Licensed under ..." stand on a line of their own; they are levelled to one
opening and the name they give. A text that merely resembles a
licence, or quotes a part of one, has another digest and is not reported.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.licence_names import licence_names

#: Spellings that count as the same, after lower-casing.
EQUIVALENT = {
    "licence": "license",
    "https:": "http:",
    "sub-license": "sublicense",
    "non-commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "per cent": "percent",
    "&": " and ",
}

#: Lines that name who holds the copyright: they start with the word or sign, then a year, a sign or a blank to fill in.
COPYRIGHT_LINE = (
    r"(?md)^[^\p{L}\p{N}\n]*(copyright[:,]? ?(\(c\)|©|\d|<|\[|\{)[^\n]*|\(c\)[^\n]*|©[^\n]*|all rights reserved[^\p{L}\p{N}\n]*)$"
)

#: Words that name who holds the copyright within a text: what stands between these two phrases.
HOLDER = r"\b(neither the name of|is provided by|in no event shall|as is and) [^\n]{1,200}? (nor the names of|as is|be liable|disclaim)s?\b"

_THING = (
    "(?:work|software|program|project|package|library|module|plugin|tool|app|application|repository|repo|file|script|code|source code|"
    "document|documentation|text|article|page|post|book|site|website|wiki|blog|content|contents|material|materials|data|dataset|database|"
    "image|images|font|release|version)"
)
#: A line that puts something under a licence; what it calls the licence is the group.
NOTICE = (
    rf"^(?:(?:(?:(?:this|the|these|all|our|my|its) )?{_THING}(?: (?:on|in|of) this {_THING})?|it) (?:is|are) )?"
    "(?:(?:hereby |also |free software |open source )?(?:made )?"
    "(?:licensed|released|distributed|available|published|provided|shared|offered|covered|governed)(?: to you)? (?:under|by)"
    "|(?:spdx )?license(?: identifier)?|under)"
    "(?: the terms(?: and conditions)? of)?(?: the| a| an)? "
    "(.{1,200}?)(?: license)?(?: the license)?(?: see (?:the )?(?:file )?(?:license|copying)(?: [^ ]+){0,6})?(?: (?:see |at )?http .*)?$"
)

#: Short licences that go round under several headings, or none, and headings besides their names. Their files start with one.
HEADED = {
    "BSD-2-Clause": ["BSD"],
    "BSD-3-Clause": ["BSD"],
    "BSD-4-Clause": ["BSD"],
    "ISC": [],
    "MIT": [],
    "Unlicense": [],
    "Zlib": [],
}


def canonical_lines(text: Column) -> Column:
    """The text with its differences of form levelled, still in lines."""
    plain = F.lower(F.coalesce(text, F.lit("")))
    for old, new in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(old), F.lit(new))
    return F.regexp_replace(F.regexp_replace(plain, COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]++", " ")


def _digest(line: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(line, r"[ \n]++", " ")), 256)


def _key(line: Column) -> Column:
    """The digest by which a text or line is looked up: notices are levelled to one opening, and holders left out."""
    plain = F.regexp_replace(F.trim(F.regexp_replace(line, r"[ \n]++", " ")), HOLDER, "$1 $2")
    return F.sha2(F.regexp_replace(plain, NOTICE, "licensed under $1"), 256)


def _usual_forms(licence: str, text: str) -> list[str]:
    """The text with and without what follows its terms, or under each of its usual headings and under none."""
    if licence not in HEADED:
        return [text, *(text[: m.end()] for m in re.finditer("END OF TERMS AND CONDITIONS", text))]
    body = text.split("\n", 1)[1]
    # Conditions are numbered or have a mark, and some copies say "and" for "and/or".
    bodies = [body, re.sub(r"(?m)^ *\d\. ", "* ", body), body.replace("and/or distribute", "and distribute")]
    names = [*HEADED[licence], *(name for of, name in licence_names() if of == licence)]
    heads = [f"{the}{name}{word}{short}" for the in ("", "The ") for name in names for word in ("", " License") for short in ("", f" ({licence})")]
    return [f"{head}\n{b}" for head in ["", *heads] for b in bodies]


def known_licences(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """Digests of known licences as ``licence, known``.

    Holds a notice for every spelling of every licence name, and each ``.txt`` file of ``folder``, by
    default the full texts that come with this package, named by the files. A text
    with several usual headings has a digest for each and one for none.
    """
    files = sorted(Path(folder or Path(__file__).parent / "licence_texts").glob("*.txt"))
    texts = [(p.stem, form) for p in files for form in _usual_forms(p.stem, p.read_text("utf-8"))]
    texts += [(licence, f"Licensed under {name}") for licence, name in licence_names()]
    rows = spark.createDataFrame(texts, "licence string, text string")
    return rows.select("licence", _key(canonical_lines(F.col("text"))).alias("known"))


def licence_scan(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``text_digest``, ``whole_licence`` and the sorted ``licences`` found.

    ``whole_licence`` is set if the whole text is a known licence; ``licences``
    also has those that a whole line names. Null and empty texts have none.
    Equal rows each get a row. ``known`` must be small enough to broadcast.
    """
    text = docs.select(F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("plain"))
    # The text digest ignores line breaks, but licences depend on them, so rows are told apart by a hash that does not.
    row = ["id", "text_digest", "text_hash"]
    own = text.select(
        "id", "plain", _digest(F.col("plain")).alias("text_digest"), F.xxhash64("plain").alias("text_hash"), _key(F.col("plain")).alias("text_key")
    )
    lines = F.filter(F.split("plain", "\n"), lambda x: F.length(F.trim(x)) > 0)
    # The first entry, null, stands for the whole text.
    units = own.select(*row, "text_key", F.explode(F.concat(F.array(F.lit(None).cast("string")), lines)).alias("line"))
    keyed = units.select(*row, F.col("line").isNull().alias("whole"), F.coalesce(_key(F.col("line")), "text_key").alias("digest"))
    names = F.broadcast(known.groupBy("known").agg(F.min("licence").alias("licence")))
    met = keyed.join(names, F.col("digest") == F.col("known"), "left").where("whole or licence is not null")
    found = met.groupBy(*row).agg(
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("whole_licence"),
        F.array_sort(F.collect_set("licence")).alias("licences"),
        F.count(F.when(F.col("whole"), 1)).cast("int").alias("rows"),
    )
    once = found.withColumn("_row", F.explode(F.sequence(F.lit(1), "rows")))
    return once.select(F.col("id").alias(id_col), "text_digest", "whole_licence", "licences")
