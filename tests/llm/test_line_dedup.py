"""Removal of repeated passages, against a plain search for repeated windows in memory.  All texts are made up."""

from __future__ import annotations

import random

import regex

from tidemark.llm.line_dedup import LEAST, PART, remove_repeated_passages


def docs(spark, texts, extra=()):
    return spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + list(extra), "doc_id bigint, text string")


def left_by(found):
    return {r["doc_id"]: r["text"] for r in found.collect()}


def expected(texts: list[str]) -> list[str]:
    """Every window is looked up among all earlier ones."""
    seen, out = set(), []
    for text in texts:
        pieces = [m.group() for m in regex.finditer(PART.replace(r"\z", r"\Z"), text)]
        gone = set()
        for at in range(max(1, len(pieces) - 2)):
            three = pieces[at:at + 3]
            if len(pieces) >= 3 and sum(map(len, three)) < LEAST and not all(p.endswith("\n") for p in three[:2]):
                continue
            window = tuple(p.rstrip(" \t\r\n") for p in three)
            if window in seen:
                gone |= {at, at + 1, at + 2}
            seen.add(window)
        out.append("".join(p for k, p in enumerate(pieces) if k not in gone))
    return out


def test_random_lines_and_clauses_equal_a_plain_search(spark):
    draw = random.Random(6)
    clauses = [" ".join(draw.choices(["red", "green", "blue", "3.5", "a"], k=draw.randint(1, 9))) + draw.choice(".,;!") for _ in range(12)]
    lines = lambda: "\n".join(" ".join(draw.choices(clauses, k=draw.choice([1, 1, 1, 2, 9]))) for _ in range(draw.randint(1, 9)))
    texts = [lines().replace("\n", draw.choice(["\n", "\n\n", " \r\n"])) for _ in range(300)]
    got = left_by(remove_repeated_passages(docs(spark, texts)))
    assert [got[k] for k in range(len(texts))] == expected(texts)


def test_later_copies_of_lines_go(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb\nz", "solo", "solo"]
    got = left_by(remove_repeated_passages(docs(spark, texts)))
    assert [got[k] for k in range(5)] == ["a\nb\nc\nd", "x\ny", "a\nb\nz", "solo", ""]


def test_a_heading_between_blank_lines_stays(spark):
    texts = ["One.\n\nConclusion\n\nFirst end.", "Two.\n\nConclusion\n\nOther end."]
    assert list(left_by(remove_repeated_passages(docs(spark, texts))).values()) == texts


def test_a_long_passage_inside_other_lines_goes(spark):
    passage = " ".join(f"made{k} up{k} words{k}{',' if k % 3 else '.'}" for k in range(1, 22))
    texts = [f"First one. {passage} And on.", f". Odd start.\n\n Its own, then. {passage} Its end.\nLast line", f"{passage}\n\nKept"]
    got = left_by(remove_repeated_passages(docs(spark, texts)))
    assert [got[k] for k in range(3)] == [texts[0], ". Odd start.\n\n Its own, then. Its end.\nLast line", "Kept"]


def test_odd_rows_and_long_texts(spark):
    long = "".join(f"line {k}\n" for k in range(60_000))
    rows = [(5, None), (6, ""), (None, "x\ny\nz"), (None, "x\ny\nz"), (7, " \n "), (8, "same row"), (8, "same row"), (9, long), (10, long + "end")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "3 AS parts_removed", "4 AS a", "5 AS at", "6 AS doc")
    found = remove_repeated_passages(table)
    assert found.columns == ["doc_id", "text", "a", "at", "doc", "parts_removed"]
    got = sorted(((r["doc_id"], r["text"], r["parts_removed"]) for r in found.collect()), key=repr)
    assert got == sorted([(5, None, 0), (6, "", 0), (None, "x\ny\nz", 0), (None, "x\ny\nz", 0), (7, " \n ", 0), (8, "same row", 0),
                          (8, "same row", 0), (9, long, 0), (10, "end", 60_000)], key=repr)
    assert remove_repeated_passages(table.limit(0)).collect() == []
