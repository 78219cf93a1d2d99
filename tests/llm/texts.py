"""Made-up texts and tables."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"
PAGE_DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long"
)

# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "data",
        "words",
        "start",
        "length",
        "spans",
        "items",
        "found",
        "version",
        "size",
        "position",
        "part",
    ),
    *(
        "fingerprint",
        "text_hash",
        "component_id",
        "surplus",
        "shard",
        "slot",
        "scores",
        "tags",
        "keep",
    ),
    *("payload", "a.b"),
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va wo xi yu ze".split()


def generate_text(seed, words):
    """So many invented words, nearly all different from those of another seed."""
    dice = random.Random(seed)
    return " ".join(
        "".join(dice.choices(_SYLLABLES, k=dice.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_rows():
    """Nulls, empty and very long texts, repeated rows, one id with two texts, and extreme ids."""
    shared = generate_text("shared", 40)
    return [
        *(
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, "x"),
            (5, shared),
            (5, shared),
            (None, shared),
            (None, None),
        ),
        *(
            (6, f"{generate_text(6, 30)} {shared}"),
            (6, f"{shared}. {generate_text(7, 9)}"),
            (7, shared),
            (7, shared),
        ),
        *(
            (8, f"{generate_text(8, 70_000)} {shared}"),
            (9, "ab" * 3000),
            (10, "AB" * 40 + "ab" * 90),
            (11, "\0" * 80),
        ),
        *(
            (-(2**63), "İ É \0\0 日本語 𝒜▁ " * 12),
            (2**63 - 1, "İ É \0\0 日本語 𝒜▁ " * 9),
            (12, "\0" * 70),
        ),
    ]


def with_conflicting_columns(rows):
    return rows.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def to_sorted_tuples(rows):
    """Rows, of a DataFrame or not, as a sorted list of plain nested tuples."""

    def plain(value):
        return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value

    return sorted(
        map(plain, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
