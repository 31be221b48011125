"""Web archives of captured pages, and one index over all of them.

Pages are written as WARC records. A payload that was captured before is not
stored again: its record says which one it revisits. Each task writes one
archive. Reading them back gives an index run per archive, sorted by URL key
and time; the runs are merged through a loser tree into one global order, in
which the captures of a URL stand together as its history.

Archives are plain text files whose records all begin with the same two lines.
The second line holds a value that was drawn at random for this set of
archives, so no page can contain it, and Spark can split archives at it
wherever their blocks end.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.groups import with_group
from quarry.session import materialize, work_dir
from quarry.sources.tables import read_table

BREAK = "\r\n"
BLANK = BREAK * 2
#: Smaller payloads are stored again each time.
LEAST_SHARED_BYTES = 0
#: Pages carry no capture time; they count as captured one second apart from here on, by page_id.
FIRST_CAPTURE = 1_577_836_800


def base32_sha1(data: Column) -> Column:
    """SHA-1 as 32 upper-case base32 digits, from its hexadecimal form 20 bits at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """A URL with its host turned round, so that a site's pages sort together: ``org,example)/page?q``."""
    host = F.lower(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"(?s)^[^:/?#]*://[^/?#]*|#.*$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(rest == "", "/").otherwise(rest))


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, refers_to`` for the pages whose payload a page with a smaller id has too."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    found = materialize(
        pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("bytes")).filter(F.col("bytes") >= least_bytes),
        "payloads",
    )
    grouped = with_group(found, "digest", "page_id", refers_to=("min", F.col("page_id")))
    return grouped.filter("page_id <> refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, mark: str, least_bytes: int = LEAST_SHARED_BYTES) -> None:
    """Writes a record for each row of ``pages`` (``page_id, url, html, captured_at``) to archives in ``folder``."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "captured_at", payload.alias("html")).join(
        materialize(revisits(pages, least_bytes), "revisits"), "page_id", "left"
    )
    again = F.col("refers_to").isNotNull()
    response = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        F.octet_length("html").cast("string"), F.lit(BLANK),
    )
    block = F.concat(response, F.when(again, "").otherwise(F.col("html")))

    def field(name: str, value: Column) -> Column:
        """A header line, left out for null; a line break in a value would end it early and is escaped."""
        safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
        return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(BREAK)), F.lit(""))

    record = F.concat(
        F.lit(_first_lines(mark)),
        field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        field("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html").cast("binary")))),
        field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        field("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("Archive-Position", F.monotonically_increasing_id()),
        F.lit("Content-Type: application/http; msgtype=response" + BREAK),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(BLANK), block,
    )
    rows.select(record.alias("value")).write.option("lineSep", BLANK).text(folder)


def _first_lines(mark: str) -> str:
    return f"WARC/1.1{BREAK}Archive-Set: {mark}{BREAK}"


def read_archives(spark: SparkSession, folder: str, mark: str) -> DataFrame:
    """One row per record: its header fields, the payload's size and digest, and where it stands.

    Size and digest of a response are worked out anew from the payload that was
    read. A revisit has them from its header.
    """
    first = _first_lines(mark)
    lines = spark.read.option("lineSep", first).text(folder).select("value", F.col("_metadata.file_name").alias("archive")).filter("value <> ''")
    head = F.substring_index("value", BLANK, 1)
    http = F.substring_index(F.substring_index("value", BLANK, 2), BLANK, -1)

    def field(name: str, of: str = "head") -> Column:
        return F.nullif(F.regexp_extract(of, rf"(?:^|\n){name}: ([^\r]*)", 1), F.lit(""))

    parts = lines.select("archive", head.alias("head"), http.alias("http"), F.octet_length("value").alias("held"), F.substr(
        "value", F.length(head) + F.length(http) + 2 * len(BLANK) + 1,
        F.length("value") - F.length(head) - F.length(http) - 3 * len(BLANK),
    ).cast("binary").alias("payload"))
    stored = field("WARC-Type") == "response"
    page = r"<urn:page:(-?\d+)>"
    return parts.select(
        "archive",
        field("Archive-Position").cast("long").alias("position"),
        (F.col("held") + len(first)).cast("long").alias("length"),
        F.regexp_extract("head", rf"\nWARC-Record-ID: {page}", 1).alias("page"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Date").alias("captured_at"),
        field("WARC-Type").alias("record_type"),
        F.when(stored, F.length("payload")).otherwise(field("Content-Length", "http").cast("long")).cast("long").alias("payload_bytes"),
        F.when(stored, base32_sha1(F.col("payload"))).otherwise(F.substr(field("WARC-Payload-Digest"), F.lit(6))).alias("payload_digest"),
        F.nullif(F.regexp_extract("head", rf"\nWARC-Refers-To: {page}", 1), F.lit("")).cast("long").alias("refers_to"),
    ).withColumn("page_id", F.nullif("page", F.lit("")).cast("long")).drop("page")


def loser_tree(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs. Every inner node remembers who lost there, so the next item costs one path to the top."""
    k, end = len(runs), (1,)
    feeds = [iter(run) for run in runs]
    heads = [((0, item) if (item := next(feed, None)) is not None else end) for feed in feeds]
    losers, winners = [0] * k, [0] * k + [*range(k)]
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best] != end:
        yield heads[best][1]
        item = next(feeds[best], None)
        heads[best] = end if item is None else (0, item)
        node = (best + k) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                losers[node], best = best, losers[node]
            node //= 2


def merged_index(records: DataFrame) -> DataFrame:
    """All records in the order of URL key, time and page, from one sorted run per archive.

    The order is cut into ranges, also within the captures of one URL, so no
    task gets a history whole. In each range, what an archive has there is a run.
    """
    keyed = records.withColumn("url_key", F.coalesce(url_key(F.col("url")), F.lit(""))).withColumn("at", F.coalesce("captured_at", F.lit("")))
    order = ["url_key", "at", "page_id", "archive", "position"]
    names = keyed.columns

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([*batches] or [pa.RecordBatch.from_pylist([], pa.schema([]))])
        if not table.num_rows:
            return
        keys = zip(*[table[c].fill_null(-1).to_pylist() if c == "page_id" else table[c].to_pylist() for c in order], strict=True)
        runs: dict[str, list[tuple]] = {}
        for row, key in enumerate(keys):
            runs.setdefault(key[3], []).append((*key, row))
        rows = [item[-1] for item in loser_tree([sorted(run) for run in runs.values()])]
        yield from table.take(pa.array(rows)).select(names).combine_chunks().to_batches()

    return keyed.repartitionByRange(*order).mapInArrow(merge, keyed.schema).drop("at")


def with_offsets(records: DataFrame) -> DataFrame:
    """Adds ``offset``, the byte at which a record begins in its archive."""
    before = Window.partitionBy("archive").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("position")


def archive(pages: DataFrame, folder: str | None = None, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Archives ``pages`` (``page_id, url, html, captured_at``) and returns the merged index over what was written.

    One record per row, repeated rows too. A null html is an empty payload; a
    null URL sorts first. A page with the id of its payload's first page is
    itself stored. ``folder`` must be on shared storage and not exist yet.
    """
    folder, mark = folder or work_dir(pages.sparkSession, "archives"), uuid.uuid4().hex
    write_archives(pages, folder, mark, least_bytes)
    return merged_index(materialize(read_archives(pages.sparkSession, folder, mark), "index-runs"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capture index of all pages, in global order."""
    captured = F.timestamp_seconds(F.lit(FIRST_CAPTURE) + F.col("page_id"))
    index = archive(read_table(spark, data_dir, "pages").withColumn("captured_at", captured))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "position", "length")
