"""WARC archives: written from pages, and read back in parallel from any byte of a file.

A reader that starts inside a file can't trust the text `WARC/1.0`, as payloads may hold it. Tasks therefore list
every place where it stands, with the place where that record would end. Only the places that the chain of ends
from the file's start reaches are records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropwise.plans.storage import new_table_path, store_table

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 as bare upper-case base32, as WARC digests have it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, smallest_revisit: int = 0) -> None:
    """Write one record for each page (page_id, url, html) to WARC files below `path`.

    Of pages with equal payloads of at least `smallest_revisit` bytes, that with the largest page_id is stored whole
    and the others refer to it. Texts are only shuffled where references are too many for Spark to broadcast.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= smallest_revisit)
    shared = digests.groupBy("digest", "bytes").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = store_table(digests.join(shared, ["digest", "bytes"]).where("page_id < first").select("page_id", "first", "digest", "bytes").distinct(), "warc_revisits")
    revisit = F.col("first").isNotNull()
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    uri = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\r\n]", "")
    body = F.when(revisit, F.lit("")).otherwise(F.coalesce(F.col("html"), F.lit("")))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", name("page_id")), line("WARC-Target-URI", uri),
        F.when(revisit, F.concat(line("WARC-Refers-To", name("first")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")))).otherwise(""),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body,
    )
    pages.select("page_id", "url", "html").join(revisits, "page_id", "left").select(record.alias("value")).write.option("lineSep", END).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Every stretch between two magics, with what its first lines say if they are a record's head."""
    text = spark.read.schema("value string").option("lineSep", MAGIC).text(path)
    head = F.substring_index("value", END, 1)
    field = lambda key: F.regexp_extract(head, rf"(?i)(?:^|\n){key}: *([^\r\n]*)", 1)
    pieces = text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("seq"), "value",
        F.octet_length("value").cast("long").alias("size"), (F.octet_length(head) + len(END)).cast("long").alias("head"),
        F.when(F.col("value").contains(END), F.expr("try_cast(regexp_extract(substring_index(value, '\\r\\n\\r\\n', 1), '(?i)(?:^|\\\\n)Content-Length: *([0-9]+)', 1) AS bigint)")).alias("length"),
        field("WARC-Type").alias("type"), field("WARC-Record-ID").alias("id"), field("WARC-Refers-To").alias("refers"),
    )
    body = F.substring(F.col("value").cast("binary"), F.col("head") + 1, F.col("length"))
    whole = F.col("size") == F.col("head") + F.col("length") + len(END)
    return pieces.withColumn("digest", F.when(whole, base32_sha1(body)))


def _reachable(spots: DataFrame) -> DataFrame:
    """Keep the spots (file, at, next) that the chain from each file's start visits, by pointer jumping.

    Neighbours that follow each other without a gap form a run, so that only runs take part in the jumps: one for a
    file whose payloads hold no magic. After k jumps a pointer spans 2**k runs.
    """
    in_file = Window.partitionBy("file").orderBy("at")
    runs = spots.withColumn("break", F.coalesce(F.lag("next").over(in_file) != F.col("at"), F.lag("at").over(in_file).isNotNull()).cast("long"))
    runs = store_table(runs.withColumn("run", F.sum("break").over(in_file)), "warc_spots")
    ends = runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("to"))
    jump = ends.join(runs.select("file", F.col("at").alias("to"), F.col("run").alias("into")), ["file", "to"]).select("file", "run", "into", F.col("to").alias("entry"))
    jump = store_table(jump, "warc_jumps")
    reached = runs.where("at = 0").select("file", "run", F.lit(0).cast("long").alias("entry"))
    while not jump.isEmpty():
        onward = reached.join(jump.withColumnRenamed("entry", "e"), ["file", "run"]).select("file", F.col("into").alias("run"), F.col("e").alias("entry"))
        reached = store_table(reached.unionByName(onward).groupBy("file", "run").agg(F.min("entry").alias("entry")), "warc_reached")
        after = jump.select("file", F.col("run").alias("into"), F.col("into").alias("then"), F.col("entry").alias("e"))
        jump = store_table(jump.join(after, ["file", "into"]).select("file", "run", F.col("then").alias("into"), F.col("e").alias("entry")), "warc_jumps")
    return runs.join(reached, ["file", "run"]).where("at >= entry").drop("break", "run", "entry")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files below `path`: file, at (byte offset), id, type, refers, payload_bytes, payload_digest.

    Files are split and read in parallel. Payloads are hashed where they are read; only a payload that itself holds
    the magic is put together from its pieces. Revisits show the payload of the record that they refer to. A file
    that ends within a record keeps its earlier records.
    """
    index = _pieces(spark, path)
    # Pieces that are no whole record keep their text: they may be parts of one.
    index = store_table(index.withColumn("value", F.when(F.col("digest").isNull(), F.col("value").cast("binary"))), "warc_pieces")
    order = Window.partitionBy("file").orderBy("block", "seq")
    placed = index.withColumn("before", F.sum(F.col("size") + len(MAGIC)).over(order) - F.col("size") - 2 * len(MAGIC))
    placed = store_table(placed.where("before >= 0").withColumnRenamed("before", "at"), "warc_places")
    spots = placed.where("length IS NOT NULL").withColumn("next", F.col("at") + len(MAGIC) + F.col("head") + F.col("length") + len(END))
    records = store_table(_reachable(spots.drop("value", "block", "seq")), "warc_records")
    whole = F.col("size") == F.col("head") + F.col("length") + len(END)
    broken = records.where(~whole).select("file", F.col("at").alias("start"), F.col("next").alias("stop"), "head", "length")
    inner = placed.select("file", "at", "size", "value").join(broken, "file").where("at >= start AND at < stop")
    missing = inner.where("value IS NULL").select("file").distinct()
    again = _pieces(spark, path).join(missing, "file", "left_semi").withColumn("before", F.sum(F.col("size") + len(MAGIC)).over(order) - F.col("size") - 2 * len(MAGIC))
    texts = placed.where("value IS NOT NULL").select("file", "at", "value").unionByName(again.select("file", F.col("before").alias("at"), F.col("value").cast("binary"))) if not missing.isEmpty() else placed.select("file", "at", "value")
    parts = texts.dropDuplicates(["file", "at"]) if not missing.isEmpty() else texts
    joined = parts.join(broken, "file").where("at >= start AND at < stop").groupBy("file", "start", "head", "length").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("p"))
    glue = F.aggregate("p", F.lit(b"").cast("binary"), lambda a, x: F.concat(a, F.lit(MAGIC).cast("binary"), x["value"]))
    body = F.substring(glue, F.lit(len(MAGIC) + 1) + F.col("head"), F.col("length"))
    mended = joined.select("file", F.col("start").alias("at"), base32_sha1(body).alias("mended"))
    full = records.join(mended, ["file", "at"], "left").select(
        "file", "at", "id", "type", F.when(F.col("refers") != "", F.col("refers")).alias("refers"),
        F.col("length").alias("payload_bytes"), F.coalesce("mended", "digest").alias("payload_digest"),
    )
    stored = store_table(full, "warc_index")
    target = stored.where("type = 'response'").select(F.col("id").alias("refers"), F.col("payload_bytes").alias("b"), F.col("payload_digest").alias("d"))
    target = target.join(stored.where("refers IS NOT NULL").select("refers").distinct(), "refers", "left_semi").dropDuplicates(["refers"])
    return stored.join(target, "refers", "left").select(
        "file", "at", "id", "type", "refers", F.coalesce("b", "payload_bytes").alias("payload_bytes"), F.coalesce("d", "payload_digest").alias("payload_digest")
    )


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive every page and return what the archives say about it.

    Null html is an empty payload, which counts as equal to other empty ones. Pages need distinct ids to be told
    apart. An empty table gives no record. Returns page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    spark = pages.sparkSession
    path = new_table_path(spark, "warc")
    write_archives(pages, path)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1)
    return read_archives(spark, path).select(
        F.expr("try_cast(regexp_extract(id, '<urn:page:(-?[0-9]+)>', 1) AS bigint)").alias("page_id"), F.col("payload_bytes").cast("long"), "payload_digest",
        F.col("type").alias("record_type"), F.when(F.col("refers").isNotNull(), number("refers").cast("bigint")).alias("refers_to"),
    )
