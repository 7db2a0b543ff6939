"""The text operators applied to whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vidlake.llm import bpe, divergence, fingerprints, language, mixing, near_duplicates, pieces, quality_rules, repeats, toxicity, urls, warc
from vidlake.llm.common import held_out, new_folder, read, saved, words

URL_RULES = [urls.Rule("net", "/", "block"), urls.Rule("example.net", "/en/", "allow"),
             urls.Rule("example.com", "/de/", "block"), urls.Rule("org", "/fr/", "allow")]
MIX_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
MIX_REPEATS = 2


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether fixed and learned quality rules keep it."""
    return quality_rules.judge(read(spark, folder, "documents"), read(spark, folder, "labels"))


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document's are.

    The edited copy has its last quarter replaced by the start of the next
    document in doc_id order.
    """
    docs = read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = fingerprints.with_fingerprint(docs, F.col("text"), "hashes", "positions")
    near = fingerprints.with_successor(own, ["text", "hashes"])
    n, quarter = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = near.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - quarter),
                                                F.substring("next_text", F.lit(1), quarter)))
    both = fingerprints.with_fingerprint(edited, F.col("edited"), "edited_hashes", "edited_positions")
    return both.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text("hashes", "positions").alias("fingerprint"),
        fingerprints.as_text("edited_hashes", "edited_positions").alias("edited_fingerprint"),
        fingerprints.likeness("hashes", "edited_hashes").alias("near_edited"),
        fingerprints.likeness("hashes", "next_hashes").alias("near_next"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document; the smallest doc_id of each is kept."""
    return near_duplicates.components(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that occurs more than once in the documents, with its first copy."""
    return repeats.repeated_passages(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150 % of all words takes from every document, with sources weighted 5, 2, 1 in turn."""
    docs = saved(read(spark, folder, "documents").select(
        "doc_id", "source", F.array("source").alias("sources"), F.size(words(F.col("text"))).cast("long").alias("size")),
        "document-sizes")
    sizes = {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = mixing.target_words(sizes, MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS)
    per_source = F.broadcast(spark.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double"))
    mixed = mixing.mix(docs, targets, MIX_REPEATS)
    return (mixed.join(per_source, mixed["source"].eqNullSafe(per_source["source"]))
            .select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken")))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    tokenizer = bpe.shared_file(spark)
    encoded = bpe.encode(docs, tokenizer)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), bpe.digest("ids").alias("ids_sha256"),
                          F.sha2(bpe.decoder(tokenizer)("ids"), 256).alias("decoded_sha256"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's pieces, the digest of the text they decode to, and the bytes they cover."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = pieces.shared_model(spark)
    encoded = pieces.encode(docs, model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), pieces.digest("ids").alias("ids_sha256"),
                          F.sha2(pieces.decoder(model)("ids"), 256).alias("decoded_sha256"),
                          F.element_at("piece_ends", -1).alias("n_bytes"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from one another, and the terms that each one favours."""
    return divergence.source_divergence(read(spark, folder, "documents"), min_documents=10, top=10)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that saw no text of the held-out fifth."""
    docs = read(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = language.learn(docs.where("not held_out").select("doc_id", "text", "lang"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a lexicon learned without the held-out fifth."""
    docs = read(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    marks = (read(spark, folder, "labels").where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    lexicon = toxicity.learn(docs, marks)
    return toxicity.score(docs, lexicon).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the trees learned from the ruled URLs."""
    judged = urls.judge(read(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, equal payloads once, and read back."""
    warc.register(spark)
    pages = read(spark, folder, "pages").select(
        F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">")).alias("record_id"),
        F.col("url").alias("target_uri"), F.col("page_id").alias("key"), F.encode("html", "utf-8").alias("payload"))
    archive = new_folder(spark, "archive")
    warc.with_revisits(pages).write.format("warc").mode("append").save(archive)
    records = spark.read.format("warc").load(archive)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, "([0-9-]+)>$", 1).cast("long")

    stored = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.when(~stored, page("refers_to")).alias("refers_to"))
