"""Token counts and keyword topics, for corpora that come without them. Built-in functions only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import alias_columns
from gapscope.llm.columns import bind_once, sanitize_text, with_struct_fields

# A run of letters and digits, or of other visible characters: a cheap stand-in for a model token.
_TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"

DEFAULT_TOPIC = "general"

# Lower-case words that point to a topic.
TOPIC_KEYWORDS = {
    "computing": (
        "software",
        "server",
        "compiler",
        "database",
        "password",
        "token",
        "api",
    ),
    "finance": (
        "invoice",
        "revenue",
        "shareholder",
        "mortgage",
        "dividend",
        "inflation",
    ),
    "health": ("patient", "diagnosis", "therapy", "clinical", "symptom", "dose"),
    "legal": ("license", "licensed", "copyright", "liability", "warranty", "plaintiff"),
    "science": (
        "theorem",
        "experiment",
        "molecule",
        "hypothesis",
        "equation",
        "species",
    ),
}


def tag_topics(
    docs: DataFrame,
    keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS,
    text: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, and the ``topic`` of which the text has the most distinct keywords.

    A tie goes to the topic listed first. A text without keywords, or a null one, is ``general``.
    """
    all_keywords = F.lit(
        sorted({word for words in keywords.values() for word in words})
    )

    def best_topic(found: Column) -> Column:
        votes = [F.struct(*alias_columns(hits=0, precedence=0, topic=DEFAULT_TOPIC))]
        for place, (topic, words) in enumerate(keywords.items(), start=1):
            hits = F.size(F.array_intersect(found, F.lit(list(words))))
            votes.append(
                F.struct(*alias_columns(hits=hits, precedence=-place, topic=topic))
            )
        return F.array_max(F.array(*votes))["topic"]

    def tags(tokens: Column) -> Column:
        topic = bind_once(F.array_intersect(tokens, all_keywords), best_topic)
        return F.struct(
            *alias_columns(n_tokens=F.size(tokens).cast("long"), topic=topic)
        )

    tokens = F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(_TOKEN), 0)
    return with_struct_fields(docs, bind_once(tokens, tags))
