"""Small tables with odd rows; all texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, source string, text_hash string, row string, digest string"


def table(spark, rows):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, s, "x", "y", "z") for i, t, s in rows], SCHEMA)


def words(seed, count, vocabulary=4000):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(count)]


def odd_rows():
    """Null and blank texts, null and repeated ids, repeated rows, ties and a long text."""
    common = " ".join(words(1, 60))
    rows = [(i, " ".join(words(i + 10, 30 + i)), f"s{i % 3}") for i in range(12)]
    rows += [(20, None, "s0"), (21, "", None), (22, " \n\t ", "s1"), (23, "\n\n", "s1"),
             (None, "no id " + common, "s2"), (None, "no id " + common, "s2"),
             (30, common, "s0"), (30, common, "s0"), (31, common, None), (30, "other text", "s0"),
             (40, common + "\n" + " ".join(words(5, 40)), "s1"),
             (41, " ".join(words(6, 40)) + "\nA shared LINE here \r\n" + common, "s1"),
             (42, "  a shared line HERE\nshort\nÀ shared line here", "s1"),
             (43, "a shared line here\nshort", "s2"), (44, "ééééé\nééééé", "s2"), (45, "ééééé", "s2"),
             (46, "a" * 700, "s2"), (47, "one two", "s2"), (48, "one two", "s0"),
             (50, " ".join(words(7, 20_000)), "s0")]
    return rows
