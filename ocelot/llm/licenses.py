"""Licence scan by canonical digests.

A text is brought to a canonical form: lower case, without copyright statements,
clause numbers and punctuation, one spelling for words that licences write in several
ways, and one name for the holders that a copy names in its terms. The
digest of the whole form is joined with the digests of known licences, and so
is the digest of each line with those of known one-line notices. Only entire
texts and entire lines match; a mention inside a sentence does not.

A null or empty text, or one of punctuation alone, has no licence. Repeated
lines count once. Extra columns are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ocelot.llm.license_texts import NOTICES, TEXTS

# words with a second spelling in licence texts, and the one kept
SPELLINGS = {
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labour": "labor",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "utilisation": "utilization",
    "whilst": "while",
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "per cent": "percent",
    "sub license": "sublicense",
}


# a statement names a year or a holder; licence texts go on with other words, also where a line begins with "copyright"
YEAR = r"[\[<{(]?(?:\d{4}|yyyy|year)\b"
TERMS = "and|are|disclaimers?|doctrines|holders?|if|including|interest|laws?|licen[cs]es?|more|notices?|on|or|owners?|ownership|permissions?|resulting|statements?|the (?:library|program|software)|those|treaty"
STATEMENT = rf"(?:copyright[^\S\n]*(?:\(c\)|©|:|{YEAR})|(?:\(c\)|©)[^\S\n]*(?:copyright\b|{YEAR}))"
HOLDER = rf"(?:copyright[^\S\n]+(?!(?:{TERMS})\b)\p{{L}}|©|\(c\)[^\S\n]+(?!you must|under patent)\p{{L}}|all rights reserved)"
# what follows a statement in licences written without line breaks
OPENING = r"(?:permission (?:is (?:hereby )?granted|to use)|redistribution and use|everyone is permitted|51 franklin st|59 temple place|licensed under|this (?:program|library) is free"
OPENING += r"|(?:mit|isc|bsd [23]-clause|apache|mozilla public|gnu (?:lesser )?general public) license|the .artistic license|creative commons (?:legal|attribution)|attribution-sharealike)"
# the rest of a statement, and the lines after it that go on with its holders: up to an empty line, and without a word of a licence
MORE_HOLDERS = rf"(?:(?:\n(?!\s*(?:\n|\z))(?![^\n]*(?:{OPENING}|licen[cs]e|spdx|terms))[^\n]++)++(?=\n\s*\n))?+"
# holders, however many; a statement ends before words of a licence
HOLDERS = r"(?:(?!licen[cs]|warrant|distribut|permission)[^\n])*?"
COPYRIGHT = rf"(?m)^[\s*#/]*(?:{STATEMENT}|{HOLDER}){HOLDERS}(?:(?={OPENING})|${MORE_HOLDERS})"
# a statement inside a line, before the licence that follows it there; the search goes on where the last one ended, never back
INNER_COPYRIGHT = rf"(?:(?m:^)|\G)(?>([^\n]*?){STATEMENT}){HOLDERS}(?={OPENING})"
# numbers of clauses, which some copies leave out or write as bullets
CLAUSE_NUMBER = r"([.:;]\s+)\d{1,2}[.)](?=\s)"

# wording of licences in which copies name their own holders, and the form kept
NAMED_HOLDERS = [
    (r"neither the names? of (?:(?!neither the name).)*? nor the names of", "neither the name of the copyright holder nor the names of"),
    (r"provided by (?:(?!provided by).)*? as is and", "provided by the copyright holders as is and"),
    (r"in no event shall (?:(?!in no event).)*? be liable", "in no event shall the copyright holders be liable"),
]


def _respelled(plain: Column, spellings: dict[str, str] = SPELLINGS) -> Column:
    return reduce(lambda c, pair: F.replace(c, F.lit(pair[0]), F.lit(pair[1])), spellings.items(), plain)


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without those that are then empty."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT, ""), INNER_COPYRIGHT, "$1")
    plain = F.regexp_replace(plain, CLAUSE_NUMBER, "$1")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(_respelled(plain), "\n"), lambda line: F.trim(line)), lambda line: line != "")


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] = TEXTS, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """(digest, whole, license): a row for each known text (whole) and one-line notice."""
    listed = "\x1e".join(f"{name}\x1f{kind}\x1f{text}" for kind, known in (("whole", texts), ("line", notices)) for name, text in known)
    parts = F.split("row", "\x1f")
    rows = spark.range(1).select(F.explode_outer(F.split(F.lit(listed), "\x1e")).alias("row")).select(parts[0].alias("license"), (parts[1] == "whole").alias("whole"), parts[2].alias("text"))
    known = rows.select("license", "whole", digest(canonical_lines(F.col("text"))).alias("digest"))
    return known.groupBy("digest", "whole").agg(F.min("license").alias("license"))


def digest(lines: Column) -> Column:
    """The digest of all lines as one, where words that a line break had parted are spelled alike too, whoever the holders are."""
    whole = _respelled(F.concat_ws(" ", lines), {a: b for a, b in SPELLINGS.items() if " " in a})
    return F.sha2(reduce(lambda c, pair: F.regexp_replace(c, *pair), NAMED_HOLDERS, whole), 256)


def scan_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Per document: doc_id, license (of the whole text, or null), notices (sorted licences of its notice lines)."""
    lines = documents.select("doc_id", canonical_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    parts = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), digest(F.col("lines")).alias("digest"))),
        F.transform(F.array_distinct("lines"), lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(line, 256).alias("digest"))),
    )
    found = lines.select("doc_id", F.explode_outer(parts).alias("p")).select("doc_id", "p.whole", "p.digest").join(known, ["whole", "digest"], "left")
    return found.groupBy("doc_id").agg(F.min(F.when(F.col("whole"), F.col("license"))).alias("license"), F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"))
