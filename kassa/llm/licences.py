"""Licence notices found by the digest of their whole, normalised text.

Case, punctuation, spacing, copyright lines and equivalent spellings do not count. Every
line and every whole text is normalised and looked up among the digests of known notices,
so only complete notices match, never a mention within a sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices as they stand in files and pages, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
]

#: Spellings that mean the same in licence texts.
SPELLINGS = {"licence": "license", "organisation": "organization"}


def normalised(text: Column) -> Column:
    """The lines of a text in lower case and one spelling, without punctuation; copyright
    lines are empty. A whole text is normalised at once, so each pattern runs once over it."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}\n]*(copyright|\(c\)|©).*$", "")
    for other, one in SPELLINGS.items():
        text = F.replace(text, F.lit(other), F.lit(one))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    text = F.regexp_replace(text, r"\bv ?(?=[0-9])", "version ")
    return F.transform(F.split(text, "\n"), F.trim)


def _joined(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def licence_notices(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """doc_id, ``line`` (from 0; null for a whole text of several lines) and ``licence`` of
    every known notice in ``docs`` (doc_id, text).

    ``notices`` (licence, text) replaces the built-in list; the join is left to the planner,
    which broadcasts it only while it is small. Null and blank texts match nothing; a notice
    that the list names twice counts once per licence; repeated rows stay.
    """
    notices = notices if notices is not None else docs.sparkSession.createDataFrame(NOTICES, "licence string, text string")
    known = notices.select("licence", _joined(normalised(F.col("text"))).alias("text")).filter("text <> ''")
    known = known.select("licence", F.sha2("text", 256).alias("digest")).distinct()
    texts = docs.select("doc_id", normalised(F.col("text")).alias("lines"))
    lines = F.transform("lines", lambda text, line: F.struct(line.alias("line"), text.alias("text")))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), _joined(F.col("lines")).alias("text")))
    parts = texts.select("doc_id", F.explode(F.when(F.size("lines") > 1, F.concat(lines, whole)).otherwise(lines)).alias("part"))
    parts = parts.filter("part.text <> ''").select("doc_id", "part.line", F.sha2("part.text", 256).alias("digest"))
    return parts.join(known, "digest").select("doc_id", "line", "licence")
