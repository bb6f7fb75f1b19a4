"""Web archives (WARC 1.1): writing pages as records and reading archives back.

An archive names no record's place; it is only known where its first record
starts and how long each record is. To read one in parallel, Spark's text reader
cuts the files at every ``WARC/1.1`` line. Each such place may start a record, or
may be text inside a page. Every candidate states, by its length, where the next
record would start. Pointer jumping then follows these statements from the start
of each file, twice as far in every step, and only the candidates that it reaches
are records.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.shared import shared_folder, written

MAGIC = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32."""
    sha = F.sha1(payload)
    # Five hexadecimal digits are four digits of base 32.
    parts = [F.lpad(F.conv(F.substring(sha, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _HEX32, _BASE32)


def write_archive(pages: DataFrame, path: str | None = None, min_bytes: int = 0, captured: dt.datetime | None = None) -> str:
    """Writes a record for each row of ``pages`` and returns the folder of the archive files.

    ``pages`` has page_id, url and html. A null html is an empty payload, and a null
    url leaves its field out. Of the pages with equal payloads of at least
    ``min_bytes`` bytes, the one with the largest id becomes a response and all others
    revisits that name it; smaller payloads are all responses. Rows that share the
    largest id are all responses, and a null id is the smallest.
    """
    path = path or f"{shared_folder(pages.sparkSession)}/warc-{uuid.uuid4().hex}"
    at = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), digest(html.cast("binary")).alias("digest"))
    same = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("times"))
    # Once these are written their size is known, and where it is small Spark leaves the pages in place.
    rows = rows.join(written(same.where("times > 1").drop("times")), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def record_id(page_id: Column) -> Column:
        return F.concat(F.lit(f"<{_ID}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(_END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", record_id(F.col("page_id"))),
        field("WARC-Date", F.lit(at)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, field("WARC-Refers-To", record_id(F.col("original")))).otherwise(""),
        F.when(revisit, field("WARC-Profile", F.lit(_PROFILE))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        F.lit("Content-Length: "), F.octet_length(block), F.lit(_END), block,
    )
    rows.select(record.alias("value")).write.option("lineSep", _END).text(path)
    return path


def _field(head: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t\r]*$", 1), F.lit(""))


def _parsed(text: Column) -> dict[str, Column]:
    """Fields of a record from the text behind its first line."""
    head = F.substring_index(text, _END, 1)
    size = _field(head, "Content-Length").try_cast("int")
    block = F.substring(text.cast("binary"), F.octet_length(head) + 5, size)
    http = F.substring_index(block.cast("string"), _END, 1)
    payload = F.substring(block, F.octet_length(http) + 5, F.octet_length(block))
    revisit = F.lower(_field(head, "WARC-Type")) == "revisit"
    page = lambda name: F.regexp_extract(_field(head, name), rf"^<{_ID}(\d+|-\d+)>$", 1).try_cast("long")
    return {
        "page_id": page("WARC-Record-ID"),
        "url": _field(head, "WARC-Target-URI"),
        "record_type": _field(head, "WARC-Type"),
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": F.when(revisit, _field(http, "Content-Length").try_cast("long")).otherwise(F.octet_length(payload).cast("long")),
        "payload_digest": F.when(revisit, F.regexp_replace(_field(head, "WARC-Payload-Digest"), "^sha1:", "")).otherwise(digest(payload)),
        "payload": F.when(~revisit, payload),
    }


def _candidates(texts: DataFrame) -> DataFrame:
    """What may be a record: the fields that it would have, and its place.

    file, number (of the row in the file), pos (where its text starts), next (where
    that of the next record would start), size, key (digest of its text).
    """
    value = F.col("value")
    head = F.substring_index(value, _END, 1)
    length = F.octet_length(head) + _field(head, "Content-Length").try_cast("long") + 2 * len(_END) + len(MAGIC)
    fields = _parsed(value)
    fields.pop("payload")
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row")]
    size = F.octet_length(value).cast("long") + len(MAGIC)
    rows = written(texts.select(*place, size.alias("size"), length.alias("length"), _key(value), F.struct(*(c.alias(n) for n, c in fields.items())).alias("fields")))

    # The windows span one row for each split of a file, then the rows of one split.
    splits = rows.groupBy("file", "split").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("bytes", "rows")))
    above = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumns({"pos": F.coalesce(F.sum("size").over(above), F.lit(0)), "number": F.count("*").over(above)})
    pos = F.col("pos") + F.col("bytes")
    return inside.join(splits, ["file", "split"]).select("file", (F.col("number") + F.col("rows")).alias("number"), pos.alias("pos"), (pos + F.col("length")).alias("next"), "size", "key", "fields")


def _key(value: Column) -> Column:
    return F.sha1(value.cast("binary")).alias("key")


def reachable(links: DataFrame, first: int) -> DataFrame:
    """``file`` and ``pos`` of all that can be reached from ``first`` in each file.

    ``links`` has file, pos and next, which is null or larger than pos.
    """
    found = written(links.where(F.col("pos") == first).select("file", "pos"))
    jumps = written(links.where("next is not null").select("file", "pos", "next"))
    while not jumps.isEmpty():
        # All that lies within one jump from the start is found, so a jump from there leads to what is new.
        found = written(found.union(found.join(jumps, ["file", "pos"]).select("file", "next")))
        onward = jumps.select("file", F.col("pos").alias("next"), F.col("next").alias("after"))
        jumps = written(jumps.join(onward, ["file", "next"]).select("file", "pos", F.col("after").alias("next")))
    return found


def _texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``key`` and ``value`` of the rows with one of ``keys``, each once."""
    return texts.select(_key(F.col("value")), "value").join(keys.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.first("value").alias("value"))


def _joined_texts(texts: DataFrame, broken: DataFrame, places: DataFrame) -> DataFrame:
    """``value`` of the records in ``broken``, which run over several rows."""
    ends = places.select("file", F.col("pos").alias("next"), F.col("number").alias("end"))
    rows = places.groupBy("file").agg(F.count("*").alias("rows"))
    spans = broken.join(ends, ["file", "next"], "left").join(rows, "file")
    last = F.coalesce("end", "rows") - 1
    parts = spans.select("file", F.col("number").alias("record"), F.explode(F.sequence(F.col("number"), last)).alias("number"))
    parts = written(parts.join(places.select("file", "number", "key"), ["file", "number"]))
    held = F.array_sort(F.collect_list(F.struct("number", "value")))
    return parts.join(_texts(texts, parts), "key").groupBy("file", "record").agg(F.array_join(held["value"], MAGIC).alias("value")).select("value")


def read_archive(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row for each record of the uncompressed archive files under ``path``.

    page_id, url, record_type, refers_to (the page whose payload a revisit repeats),
    payload_bytes and payload_digest (of the full payload: measured for responses, as
    stated for revisits) and, with ``payloads``, the payload as binary (null for
    revisits). A file that does not start with a record has no rows. Behind a record
    with a wrong length no more records are found.
    """
    texts = spark.read.option("lineSep", MAGIC).text(path)
    places = written(_candidates(texts))
    real = written(reachable(places, len(MAGIC)).join(places, ["file", "pos"]))
    # Where a record does not end with its row, the mark stands in its payload.
    whole = real.where(F.col("next") <= F.col("pos") + F.col("size"))
    broken = real.where(F.col("next") > F.col("pos") + F.col("size"))
    made = lambda rows: rows.select(*(c.alias(n) for n, c in _parsed(F.col("value")).items()))
    out = made(whole.select("key").join(_texts(texts, whole), "key")) if payloads else whole.select("fields.*")
    if not broken.isEmpty():
        mended = made(_joined_texts(texts, broken, places))
        out = out.union(mended if payloads else mended.drop("payload"))
    return out
