"""Reports over the Parquet tables `documents`, `embeddings`, `labels` and `benchmark`."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from signalyard.llm import (
    clustering,
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    repetitions,
    sentence_pieces,
    sharding,
    token_counts,
    toxicity,
)

SHARDS = 8
MIX_SHARE, MIX_MAX_RATE = 1.5, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_weights(sources: list[str | None]) -> list[int]:
    """Return a mixture weight for each source, cycling through 3, 1 and 2."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and confidence. One third is held out from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = language.train_language_model(docs.filter(~col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected `licenses` (usually empty) and the matching `notices`."""
    docs = read_table(spark, data_dir, "documents")
    notice = struct("license", "containment", "first_word", "last_word")
    matches = licenses.scan_licenses(docs)
    notices_by_doc = matches.groupBy("doc_id").agg(collect_list(notice).alias("found"))
    notices = array_sort(coalesce("found", array()))
    return (
        docs.select("doc_id")
        .join(notices_by_doc, "doc_id", "left")
        .select(
            "doc_id", notices["license"].alias("licenses"), notices.alias("notices")
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.85) and whether it is kept."""
    return near_duplicates.find_near_duplicate_components(
        read_table(spark, data_dir, "documents"), 0.85
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, and its shard if one more were added.

    Null text is treated as empty.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(col("doc_id"), SHARDS + 1)
    return sharding.assign_shards(manifest, SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, best alignment score and leaked passages."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark_items).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.score"), lit(0.0)).alias("score"),
        "leaks",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans. One fifth is held out from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _assign_fold(5) == 0
    model = toxicity.train_toxicity_model(docs, labels.filter(~is_held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts by kind, a digest of its seed spans, and all spans.

    Seeds are the well-formed identifiers. Spans are formatted as `kind:start:end`, sorted by start
    and kind, and comma-separated. `n_spans` counts all spans, and `n_secret` counts the secrets.
    """
    docs = read_table(spark, data_dir, "documents")
    kinds = [*personal_data.PII_KINDS, personal_data.SECRET_KIND]
    span = struct(
        "start",
        array_position(lit(kinds), col("kind")).alias("rank"),
        concat_ws(":", "kind", "start", "end").alias("text"),
        "kind",
        "is_seed",
    )
    mentions = personal_data.find_personal_data(docs)
    spans_by_doc = mentions.groupBy("doc_id").agg(collect_list(span).alias("all"))
    spans = array_sort(coalesce("all", array()))
    seeds = F.filter(spans, lambda span: span["is_seed"])

    def count_spans(kind: str, spans_col: Column = seeds) -> Column:
        return size(F.filter(spans_col, lambda span: span["kind"] == kind)).cast("long")

    return (
        docs.select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *(count_spans(kind).alias(f"n_{kind}") for kind in personal_data.PII_KINDS),
            sha2(array_join(seeds["text"], ","), 256).alias("base_sha256"),
            array_join(spans["text"], ",").alias("spans"),
            count_spans(personal_data.SECRET_KIND, spans).alias("n_secret"),
            size(spans).cast("long").alias("n_spans"),
        )
    )


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's 50k byte-level BPE tokens, in total and by the line they start in."""
    vocabulary = token_counts.Vocabulary.load("byte_bpe_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents")
    counts_df = token_counts.attribute_tokens(
        docs, vocabulary, token_counts.line_sections(col("text"))
    )
    return counts_df.select(
        "doc_id", "n_tokens", col("section_tokens").alias("lines"), "crossing_tokens"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, at most two copies."""
    plan_df = mixing.plan_mix(
        read_table(spark, data_dir, "documents"),
        {"source": source_weights},
        total_share=MIX_SHARE,
        max_rate=MIX_MAX_RATE,
    )
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        col("source_target").alias("target"),
        (col("size") * col("copies")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 64-dimensional vectors to eight clusters, adding the inertia and a centroid digest."""
    vectors = read_table(spark, data_dir, "embeddings")
    centroids = clustering.fit_centroids(
        vectors, 8, clustering.QuantizationGrid(64, 1024), rounds=10, seed=3
    )
    assignments = clustering.assign_clusters(vectors, centroids)
    centroid_strings = (
        ",".join(map(str, centroid)) for centroid in centroids.positions.tolist()
    )
    digests = array(*(sha2(lit(centroid), 256) for centroid in centroid_strings))
    return clustering.with_inertia(
        assignments.select("vec_id", "cluster", "distance")
    ).withColumn("centroid_sha256", digests.cast("array<string>")[col("cluster")])


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids (with EOS) and of the decoded text."""
    model = sentence_pieces.PieceModel.load("piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents")
    encoded = sentence_pieces.encode_pieces(docs, model, add_end=True)
    return sentence_pieces.decode_pieces(encoded, model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """Summarise each document's periodic runs.

    Returns the run count, the most repeated run, and digests of the runs and the collapsed text.
    """
    run_lines = expr(
        r"transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n')"
    )
    runs_df = repetitions.find_periodic_runs(docs.select("doc_id", "text"))
    return runs_df.withColumn(
        "best", repetitions.most_repeated_run(col("runs"))
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )
