"""Small test corpora. All text is synthetic."""

import random

from tests.support.frames import frame

DOCS_SCHEMA = "doc_id long, text string"
FULL_DOCS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    *(
        "key",
        "key_",
        "values",
        "fields",
        "row",
        "salt",
        "count",
        "copy",
        "copies",
        "rate",
        "size",
    ),
    *(
        "score",
        "rank",
        "shard",
        "position",
        "variant",
        "node",
        "digest",
        "lines",
        "hit_words",
    ),
    *(
        "document",
        "component_id",
        "spans",
        "place",
        "dimension",
        "run",
        "offset",
        "odd.name",
    ),
]


def docs_frame(spark, rows, schema=DOCS_SCHEMA):
    return frame(spark, schema, rows).coalesce(3)


def with_conflicting_columns(rows):
    return rows.selectExpr(
        "*", *[f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def words(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def random_text(seed, num_words, vocabulary=5000):
    return " ".join(words(seed, num_words, vocabulary))


def synthetic_language_text(syllables, seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu", "ne", "sa"],
    "bb": ["sch", "ung", "ö", "ei", "ne", "ter"],
    "cc": ["ak", "ir", "ot", "um", "en", "as"],
}


def in_order(rows):
    """Return the rows as tuples sorted with nulls first, for order-independent comparison."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def contiguous_ranges(positions):
    """Return the maximal runs of consecutive integers as half-open `(start, end)` ranges."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return list(zip(starts, ends))
