"""Manifests of made-up tables against a tree built in plain Python."""

import hashlib
from itertools import groupby

import pytest

from ledgerlens.llm.manifest import row_digest, verified_rows


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top digest and each leaf's siblings before and after it, level by level."""
    paths, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                for leaf in own[j]:
                    paths[leaf].append(("".join(nodes[run[0]:j]), "".join(nodes[j + 1:run[-1] + 1])))
        nodes, own = [sha(*(nodes[j] for j in run)) for run in runs], [[leaf for j in run for leaf in own[j]] for run in runs]
    return nodes[0], paths


def expected(rows):
    """What each (group, id, digest, received) row should come to."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, *r[2:]))
    groups = [list(same) for _, same in groupby(rows, key=lambda r: r[0])]
    parts = [(group, *tree([r[2] for r in group])) for group in groups]
    root, upper = tree([top for _, top, _ in parts])
    out = []
    for (group, top, paths), above in zip(parts, upper, strict=True):
        for (_, own_id, digest, received), path in zip(group, paths, strict=True):
            folded = received
            for before, after in path + above:
                folded = sha(before, folded, after)
            siblings = sha(*(before + after for before, after in path + above))
            out.append((own_id, digest, top, root, siblings, folded, folded == root))
    return sorted(out, key=str)


def rows_of(sizes):
    """Made-up leaves: so many per group, every fifth of them altered on its way back."""
    return [(group, i, sha(f"{group}{i}"), sha(f"{group}{i}", "x" if i % 5 == 0 else ""))
            for group, size in sizes.items() for i in range(size)]


@pytest.mark.parametrize("sizes", [{"one": 1}, {"one": 2, None: 17}, {"a": 16, "B": 300, "é": 1, "": 33, None: 257},
                                   {f"g{i}": 1 + i % 3 for i in range(40)}])
def test_equals_plain_tree(spark, sizes):
    """Lone leaves, full and broken runs, three levels, a null group and more groups than children of a node."""
    rows = rows_of(sizes)
    table = spark.createDataFrame(rows, "group string, id long, digest string, received string").repartition(5)
    got = sorted(map(tuple, verified_rows(table).collect()), key=str)
    assert got == expected(rows)
    assert [not r[6] for r in got] == [r[0] % 5 == 0 for r in got]


def test_repeated_rows_and_missing_ids(spark):
    """Repeated rows are leaves of their own; rows without an id come first."""
    rows = rows_of({"a": 20})[:18] * 2 + [("a", None, sha("x"), sha("x")), ("a", None, sha("y"), sha("z"))]
    table = spark.createDataFrame(rows, "group string, id long, digest string, received string")
    assert sorted(map(tuple, verified_rows(table).collect()), key=str) == expected(rows)


def test_no_rows(spark):
    """An empty table gives an empty one."""
    empty = spark.createDataFrame([], "group string, id long, digest string, received string")
    assert verified_rows(empty).collect() == []


def test_row_digest(spark):
    """Values are told from each other by their lengths, nulls from empty texts, and bytes are counted, not letters."""
    rows = spark.createDataFrame([(1, "é", None), (-12, "", "-"), (None, "long" * 30_000, "1:a")], "a long, b string, c string")
    got = [r[0] for r in rows.select(row_digest("a", "b", "c")).collect()]
    assert got == [sha("1:1", "2:é", "-"), sha("3:-12", "0:", "1:-"), sha("-", "120000:", "long" * 30_000, "3:1:a")]
