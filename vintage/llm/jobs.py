"""Jobs over a folder of tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm.byte_pair import encode_column, read_ranks
from vintage.llm.licences import scan_licences
from vintage.llm.mixing import mix_sources
from vintage.llm.near_duplicates import near_duplicate_groups
from vintage.llm.neighbours import nearest_neighbours
from vintage.llm.phrases import collocations
from vintage.llm.quality import CompressionClassifier, labelled_sample, score_quality
from vintage.llm.repeated_text import remove_repeated_text
from vintage.llm.secret_scan import scan_secrets
from vintage.llm.term_search import top_matches
from vintage.llm.toxicity import fit_toxicity, score_toxicity
from vintage.llm.vectors import finite_vectors
from vintage.llm.whitening import fit_whitening, whiten

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Labelled documents that a classifier learns from at most.
TRAINING_ROWS = 6000


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents to ids, decode them again, and report digests of both."""
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = _read(spark, data_dir, "documents")
    return encode_column(docs, tokens, with_ids=False, with_digests=True)


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes lie in passages of 400 bytes that occur elsewhere too, and the text without them.

    The digest is that of the remaining bytes; in ``text`` a character that was cut apart is a replacement character.
    """
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_text(docs, min_bytes=400, whole_characters=False)
    return cut.select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicate_groups(_read(spark, data_dir, "documents"), words=4, similarity_percent=80)


def _unseen(column: str) -> Column:
    """Rows kept out of training, a fifth of all, chosen by a checksum of the id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    vectors = finite_vectors(_read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    found = nearest_neighbours(vectors.where("id % 20 = 0"), vectors, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def best_integer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest inner products over whole-numbered weights for every fiftieth embedding."""
    vectors = finite_vectors(_read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    weights = F.transform("vector", lambda x: F.floor(x.cast("double") * 256))
    terms = vectors.select("id", weights.alias("vector"))
    found = top_matches(terms.where("id % 50 = 0"), terms, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from labelled ones outside the held-out fifth."""
    docs = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").where(~_unseen("doc_id"))
    texts, marks = labelled_sample(docs, labels, "toxic", TRAINING_ROWS)
    scored = score_toxicity(docs, fit_toxicity([t.decode("utf-8", "ignore") for t in texts], marks))
    return scored.select(
        "doc_id", _unseen("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from labelled ones outside the held-out fifth."""
    docs = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").where(~_unseen("doc_id"))
    scored = score_quality(docs, CompressionClassifier.fit(*labelled_sample(docs, labels, "quality", TRAINING_ROWS)))
    return scored.select(
        "doc_id", _unseen("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture where large sources weigh less than their size."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "source", F.length("text").alias("size"))
    return mix_sources(docs, size=F.col("size"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence sentences and licences found in every document."""
    return scan_licences(_read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding, in steps of 1/64.

    Entries are held within 2^45 steps, so that sums stay exact.
    """
    vectors = finite_vectors(_read(spark, data_dir, "embeddings"), "vec_id", "embedding")
    steps = F.transform("vector", lambda c: F.floor(F.least(F.greatest(64 * c.cast("double"), F.lit(-(2.0**45))), F.lit(2.0**45))) + 1_000_000)
    whole = vectors.select("id", steps.alias("vector"))
    rows = whiten(whole, fit_whitening(whole, 16)).select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
    return rows.select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.col("count").alias("n"), "deviation",
        F.col("part.whitened").alias("whitened"), F.col("part.explained").alias("explained"), "identity_error",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the general kinds, and all spans as text."""
    found = scan_secrets(_read(spark, data_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def listed(secrets: Column) -> Column:
        return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of 2 to 4 words of each language."""
    return collocations(_read(spark, data_dir, "documents"))
