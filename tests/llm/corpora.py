"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from tests.support.rows import make_df

TEXT_SCHEMA = "doc_id long, text string"


def documents(spark, rows, schema=TEXT_SCHEMA):
    return make_df(spark, rows, schema).repartition(3)


def random_text(seed, num_words, vocabulary=100_000):
    """Generate a text of random words. The default vocabulary is large enough to avoid shared phrases."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows():
    """Return rows covering nulls, empty and blank texts, unusual characters, duplicates and conflicting IDs."""
    multiline_text = "\n".join(random_text(seed, 12) for seed in range(900, 906))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r "),
        (9004, "one"),
        (9005, "ÉCOLE École\u00a0x\u2003y \x1c \x00 𝒳😀 \ufeff\x85 İß\r\n"),
        (9006, multiline_text),
        (9006, multiline_text),
        (9006, random_text(907, 70)),
        (None, multiline_text),
        (None, random_text(908, 70)),
        (None, None),
        (-5, random_text(909, 60)),
    ]


def with_clashing_columns(df, *names):
    """Add columns with the given names, the operators' internal column names, and a name containing a dot."""
    default_names = [
        "row",
        "attached",
        "measures",
        "new_fields",
        "candidates",
        "own_key",
        "count",
        "id",
        "s",
        "a.b",
    ]
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in (*default_names, *names)]
    )


def read_sample_rows(sample_dir, table_name="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(
        f"{sample_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
