"""Finding personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Removing those is not enough if other words of a document point to the same
person.  How much a word discloses is measured on the whole corpus: the
pointwise mutual information of word and address, as a share of the
information in the address itself.  1 means that the word occurs nowhere
without it.  Most addresses occur in a single text, which proves nothing about
the words around them.  So the same is measured for what addresses share (mail
domain, network, card issuer, telephone exchange), and a name that is part of
a mail address needs no repetition.  In documents that hold an address, words
above the threshold are marked too.  The sanitised text has addresses and
numbers generalised to their kind, and disclosing words removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.hash_filter import HashFilter
from reelhouse.llm.hashing import word_hashes
from reelhouse.llm.tables import plain_words, read_corpus
from reelhouse.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")
DISCLOSURE = 0.9     # share of an entity's information that a word may not reach
LEAST_TEXTS = 3      # different texts in which word and entity must meet, unless the word is a name in the entity
LEAST_NAME = 3       # letters

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = regex.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A digit run that fails from its start fails from every later digit, so only starts are tried.
IP = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = regex.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
NAME = regex.compile(r"[a-z]+")

FOUND = "doc_id long, text string, text_id long, spans array<struct<kind:string,start:long,end:long>>, entities array<long>, names array<struct<entity:long,term:long>>"


def passes_luhn(digits: str) -> bool:
    """The check-digit test of payment cards."""
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all addresses and numbers, by start and then kind."""
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            spans.append(("email", start, m.end()))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() < 14:
            continue
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _entity(kind: str, value: str) -> int:
    """A number for what a span names, however it is written."""
    plain = value.lower() if kind in ("email", "ip") else "".join(c for c in value if c.isdigit())
    return int.from_bytes(hashlib.blake2b(f"{kind}:{plain}".encode(), digest_size=8).digest(), "little", signed=True)


def _shared(kind: str, value: str) -> int:
    """A number for what a span has in common with others of the same owner or place."""
    if kind == "email":
        return _entity("email", value[value.index("@"):])
    if kind == "ip":
        return _entity("ip", value[:value.rindex(".") + 1])
    digits = "".join(c for c in value if c.isdigit())
    return _entity(f"{kind} group", digits[:6] if kind == "card" else digits[:-4])


def _names(value: str) -> list[int]:
    """The names in a mail address before its @, hashed as words."""
    names = {n for n in NAME.findall(value[:value.index("@")].lower()) if len(n) >= LEAST_NAME}
    return word_hashes(" ".join(sorted(names)).encode()).view(np.int64).tolist()


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of every document; the text stays only where there are any."""
    for batch in batches:
        texts, spans, entities, names = [], [], [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            found = find_spans(text)
            texts.append(text if found else None)
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            entities.append(sorted({number(k, text[s:e]) for k, s, e in found for number in (_entity, _shared)}))
            pairs = {(_entity(k, text[s:e]), term) for k, s, e in found if k == "email" for term in _names(text[s:e])}
            names.append([{"entity": entity, "term": term} for entity, term in sorted(pairs)])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("text_id"), pa.array(spans, kind), pa.array(entities, pa.list_(pa.int64())),
             pa.array(names, pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.int64())])))],
            ["doc_id", "text", "text_id", "spans", "entities", "names"])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text, hashed."""
    for batch in batches:
        terms = [np.unique(word_hashes((t or "").encode())).view(np.int64) for t in batch.column("words").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(terms, pa.list_(pa.int64()))], ["row", "terms"])


def _count_words(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """In how many documents each wanted ``term`` occurs, over the whole corpus."""
    held = documents.sparkSession.sparkContext.broadcast(HashFilter(wanted, F.col("term")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for text in batch.column("words").cast(pa.binary()).to_pylist():
                terms = word_hashes(text or b"").view(np.int64)
                found.append(np.unique(terms[held.value.keeps(terms)]))
            terms, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], ["term", "n"])

    words = documents.select(plain_words(F.col("text")).alias("words"))
    return words.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("term_docs"))


def _disclosing(found: DataFrame, documents: DataFrame, total: int, limit: float) -> DataFrame:
    """Words that give an entity away: rows (entity, term).

    A word discloses an entity only if it occurs in few documents besides those
    of the entity.  Its documents among those with addresses are a lower bound
    of all its documents, so most words are ruled out before the whole corpus is
    searched for the rest.
    """
    holders = found.where("size(entities) > 0").select("text_id", "text", "entities", "names").groupBy("text_id").agg(
        F.any_value("text").alias("text"), F.any_value("entities").alias("entities"), F.any_value("names").alias("names"), F.count("*").alias("docs"))
    pairs = holders.select("text_id", "docs", F.explode("entities").alias("entity"))
    entities = materialize(pairs.groupBy("entity").agg(F.count("*").alias("texts"), F.sum("docs").alias("entity_docs")), "entities")
    links = pairs.join(entities.where(F.col("texts") >= LEAST_TEXTS).select("entity"), "entity")
    terms = materialize(holders.select(F.col("text_id").alias("row"), plain_words(F.col("text")).alias("words")).mapInArrow(
        _words, "row long, terms array<long>").join(holders.select(F.col("text_id").alias("row"), "docs"), "row"), "terms")
    held = terms.select("docs", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("docs").alias("held"))
    named = holders.select("docs", F.explode("names").alias("name")).groupBy("name.entity", "name.term").agg(F.sum("docs").alias("both"))
    repeated = links.join(terms.select("row", "terms"), links["text_id"] == F.col("row")).select("entity", "docs", F.explode("terms").alias("term")).groupBy(
        "entity", "term").agg(F.count("*").alias("texts"), F.sum("docs").alias("both")).where(F.col("texts") >= LEAST_TEXTS)
    information = -F.log(F.col("entity_docs") / F.lit(float(total)))
    discloses = lambda docs: (information > 0) & (
        F.log(F.col("both") * F.lit(float(total)) / (F.col("entity_docs") * docs)) >= F.lit(limit) * information - 1e-9)
    joint = materialize(repeated.select("entity", "term", "both").union(named.select("entity", "term", "both")).distinct().join(
        entities, "entity").join(held, "term", "left").where(discloses(F.coalesce("held", F.lit(1)))), "joint")
    counts = _count_words(documents, joint.select("term").distinct())
    return joint.join(counts, "term").where(discloses(F.col("term_docs"))).select("entity", "term").distinct()


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with addresses and numbers generalised to their kind and disclosing words removed."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], "" if kind == "term" else f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _sanitise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the disclosing words, outside the spans that are there already, and the text without any of them."""
    for batch in batches:
        added, texts = [], []
        for text, spans, terms in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "terms"))):
            more = []
            if terms:
                places = [m.span() for m in WORD.finditer(text)]
                hashes = word_hashes(" ".join(text[s:e].lower() for s, e in places).encode()).view(np.int64)
                inside = np.zeros(len(text) + 1, bool)
                for span in spans:
                    inside[span["start"]:span["end"]] = True
                more = [{"kind": "term", "start": places[i][0], "end": places[i][1]}
                        for i in np.flatnonzero(np.isin(hashes, terms)) if not inside[places[i][0]:places[i][1]].any()]
            added.append(more)
            texts.append(redact(text, [(s["kind"], s["start"], s["end"]) for s in spans + more]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("spans"), pa.array(
                added, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))), pa.array(texts, pa.string())],
            ["doc_id", "spans", "added", "sanitised"])


def find_personal_data(documents: DataFrame, limit: float = DISCLOSURE) -> DataFrame:
    """Personal data per document: ``doc_id``, ``spans`` (by pattern), ``added`` (disclosing words) and ``sanitised``.

    Needs ``doc_id`` and ``text``; others are ignored.  One row per input row.
    Spans are (kind, start, end) in code points, end exclusive.  ``sanitised`` is
    the text without them, null where the text holds none and stays as it is.
    A null text is empty.  Equal texts count once when asking in how many texts
    a word and an entity meet.  An empty table gives an empty result.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("text", F.length("text")).alias("text_id"))
    found = materialize(rows.mapInArrow(_find, FOUND), "personal_data")
    disclosing = materialize(_disclosing(found, documents, max(1, found.count()), limit), "disclosing")
    holders = found.where("size(spans) > 0")
    terms = holders.select("text_id", F.explode("entities").alias("entity")).join(disclosing, "entity").groupBy(
        "text_id").agg(F.collect_set("term").alias("terms"))
    spans = "array<struct<kind:string,start:long,end:long>>"
    cleaned = holders.select("doc_id", "text_id", "text", "spans").join(terms, "text_id", "left").mapInArrow(
        _sanitise, f"doc_id long, spans {spans}, added {spans}, sanitised string")
    return found.where("size(spans) = 0").select(
        "doc_id", "spans", F.col("spans").alias("added"), F.lit(None).cast("string").alias("sanitised")).unionByName(cleaned)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts by kind, a digest of the pattern spans, all spans as text, and the sanitised text where it differs."""
    found = find_personal_data(read_corpus(spark, tables_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    in_order = F.transform(F.array_sort(F.transform(F.concat("spans", "added"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit(list(KINDS)), s["kind"]).alias("no"), s["kind"].alias("kind"), s["end"].alias("end")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", *[count(k) for k in KINDS[:4]], F.sha2(joined(F.col("spans")), 256).alias("base_sha256"), joined(in_order).alias("spans"), "sanitised")
