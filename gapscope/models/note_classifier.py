"""Text classifier trained on the extractor's gap labels, to triage notes without an LLM call."""

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.text import coalesce_empty
from gapscope.models.token_model import fit_token_model
from gapscope.notes.abstraction import get_latest_replies
from gapscope.notes.audit import LOW_CONFIDENCE_THRESHOLD
from gapscope.sources.scratch import materialize_to_parquet

# Labelled notes whose ID is divisible by this value are held out for testing.
TEST_SPLIT_MODULUS = 5


def tokenize_notes(notes: DataFrame) -> DataFrame:
    """Replace ``clinical_note`` with a ``tokens`` column of word unigrams and bigrams.

    Bigrams distinguish "stopped losartan" from "continues losartan". Numbers are dropped.
    """
    words = F.regexp_extract_all(
        F.lower(coalesce_empty("clinical_note")), F.lit(r"\p{L}+"), 0
    )
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        notes.withColumn("words", words)
    )
    return with_bigrams.withColumn("tokens", F.concat("words", "pairs")).drop(
        "clinical_note", "words", "pairs"
    )


def predict_note_gaps(notes: DataFrame, results: DataFrame) -> DataFrame:
    """Return each note's ``label``, ``split`` and predicted ``gap_probability``.

    The label is ``has_care_gap`` from the note's latest parsed reply, if that reply meets the
    confidence threshold. The model is fitted only on the text and labels of the "train" split.
    """
    is_confident = F.col("confidence_score") >= LOW_CONFIDENCE_THRESHOLD
    reply_labels = results.withColumn(
        "label", F.when(is_confident, F.col("has_care_gap"))
    )
    split = (
        F.when(F.isnull("label"), "unlabeled")
        .when(F.col("note_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    labelled = notes.join(
        get_latest_replies(reply_labels, "label"), "note_id", "left"
    ).select("note_id", split.alias("split"), "label", "clinical_note")
    examples = tokenize_notes(materialize_to_parquet(labelled, "labelled-notes"))
    training = examples.filter(F.col("split") == "train").withColumn("weight", F.lit(1))
    return fit_token_model(training, hash_bits=16, penalty=10.0).score(
        examples, "gap_probability"
    )
