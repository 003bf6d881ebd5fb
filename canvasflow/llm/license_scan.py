"""Licences by the digest of their canonical text.

Case, punctuation, line ends, copyright notices, names and equivalent spellings
vary between copies of one licence.  Each text is brought to a canonical form, and
its digest is joined to the digests of the known texts; the same is done for
every line, to find notices such as "Released under the MIT License." within a
longer document.

Null and empty texts, and those of copyright notices alone, match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.llm.common import read_table, whole_text
from canvasflow.llm.license_texts import NOTICES, TEXTS, forms

#: Spellings that mean the same, in lower case, with the one that stands for them.
SPELLINGS: dict[str, str] = {
    r"licenc": "licens",
    r"sub-\s*licens": "sublicens",
    r"non-?\s*commercial": "noncommercial",
    r"non-?\s*infringement": "noninfringement",
    r"merchantibility": "merchantability",
    r"http:": "https:",
}
#: Words after "copyright" in the sentences of licences, where it names no holder.
_NO_HOLDER = ("notices?|holders?|owners?|ownership|licens\\w*|laws?|statements?|interest|permission|treaty|doctrines|"
              "disclaimer|line|and|or|in|on|if|is|are|also|like|those|patent|the (?:software|library|program)|the$")
#: How known titles, texts and notices begin: a copyright notice before them ends there.
_OPENINGS = (
    "permission (?:is|to use)", "redistribution and use", "everyone is permitted", "this (?:is free|software is provided)",
    "this (?:program|library) (?:is free|comes with)", "gnomovision comes", "(?:licensed|released) under",
    "this work is licensed", "spdx license", "terms and conditions", "preamble", "1 definitions", "(?:the )?mit license",
    "(?:the )?isc license", "(?:the |new |simplified |modified )?bsd", "zero clause", "boost software", "apache license",
    "gnu (?:lesser )?general", "mozilla public", "(?:the )?unlicense", "(?:the )?zlib license")
#: Words of terms, which no copyright notice has.
_TERMS = "not|must|shall|you|only|except|provided|permission"
_GAP = r"(?: ?\n ?| )"
_START = (rf"(?:\bcopyright{_GAP}(?:c\b|\d|yyyy\b)|\bc{_GAP}\d{{4}}\b|\ball{_GAP}rights{_GAP}reserved\b"
          rf"|(?<=\A ?|\n ?|license[ \n])copyright{_GAP}(?!(?:{_NO_HOLDER})\b)\p{{L}})".replace("the (", r"the\s+("))
#: A copyright notice of one paragraph, on any number of lines, before an opening, another notice or the end.
NOTICE = (rf"{_START}[\p{{L}}\p{{N}}]*+(?:{_GAP}(?!(?:{_TERMS})\b)[\p{{L}}\p{{N}}]++){{0,60}}?"
          rf"(?=\s+(?:{_START}|{'|'.join(_OPENINGS).replace(' ', r'\s+')})|\s*\z)")
#: Any other line that only says who holds the copyright.
COPYRIGHT_LINE = rf"^(copyright (c |\d|(?!({_NO_HOLDER})\b)\p{{L}})|c \d|all rights reserved$)"
#: Phrases between which licences name the holder or organisation.
NAMED = (r"\b(neither the name of|software is provided by|as is and|event shall) [\p{L}\p{N} ]{1,150}?"
         r"(nor the names of|as is and any express|disclaims all warranties|be liable for any (?:special )?direct)\b")


def canonical_lines(text: str | Column) -> Column:
    """The lines of a text in canonical form, without empty lines and copyright notices."""
    plain = F.regexp_replace(F.lower(whole_text(text)), "©", "copyright ")
    for spelling, usual in SPELLINGS.items():
        plain = F.regexp_replace(plain, spelling, usual)
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    plain = F.regexp_replace(plain, NOTICE, "\n")
    lines = F.transform(F.split(plain, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))


def canonical_text(lines: str | Column) -> Column:
    """Canonical lines as one, without the names that licences mention."""
    return F.regexp_replace(F.array_join(lines, " "), NAMED, "$1 $2")


def digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def known_licenses(spark: SparkSession, texts: dict[str, str] | None = None,
                   notices: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """(digest, unit, license) of the known texts, in all their forms, and notices."""
    rows = [("text", name, form) for name, text in (TEXTS if texts is None else texts).items()
            for form in sorted(forms(name, text))]
    rows += [("line", name, text) for name, of in (NOTICES if notices is None else notices).items() for text in of]
    table = spark.createDataFrame(rows, "unit string, license string, text string")
    return table.select(digest(canonical_text(canonical_lines("text"))).alias("digest"), "unit",
                        "license").distinct()


def scan_licenses(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, unit, line, license): each whole text, and each line, that is a known one.

    ``line`` counts the lines of the canonical text from 1; 0 stands for the whole
    text.  A document of one line can match as both.
    """
    lined = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), canonical_lines(f"`{text}`").alias("lines"))
    whole = F.array(digest(canonical_text("lines")))
    units = lined.select(
        "doc_id", F.posexplode(F.concat(whole, F.transform("lines", lambda line: digest(line)))).alias("line", "digest"))
    units = units.withColumn("unit", F.when(F.col("line") == 0, "text").otherwise("line"))
    return units.join(F.broadcast(known), ["digest", "unit"]).select("doc_id", "unit", "line", "license")


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text and notice in the documents."""
    return scan_licenses(read_table(spark, folder, "documents"), known_licenses(spark))
