"""Small tables with odd rows, made up for these tests."""

from __future__ import annotations

WORDS = "the river runs past an old mill and turns slowly under three low stone bridges before evening".split()


def prose(seed: int, n: int) -> str:
    """Invented text of n words without long repetitions."""
    out, x = [], seed * 7919 + 17
    for i in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        out.append(WORDS[x >> 8 & 15] + str(x >> 16 & 63 if i % 3 == 0 else ""))
    return " ".join(out)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, tiny, repeated, very long and non-English texts; ids may be null or repeat."""
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "x"), (5, "a b a b a b a b"), (5, "a b a b a b a b"),
        (6, prose(1, 300)), (7, prose(1, 300)), (8, prose(2, 40_000)), (9, "12 34 !!"), (10, "line one\nline one\n\nline two"),
        (11, "Ünïcode wörds — ß Σ 漢字 🙂   end\r\nnext\x0bline\x1cunit"), (12, "w" * 3000), (None, "row without an id"),
    ]


def odd_documents(spark):
    """The odd texts as a documents table, with columns that clash with names operators use."""
    return spark.createDataFrame(
        [(i, t, None, "s", 0, "x", 1.0, [1], 7) for i, t in odd_texts()],
        "doc_id long, text string, lang string, source string, n_chars long, id string, score double, matches array<int>, key int")
