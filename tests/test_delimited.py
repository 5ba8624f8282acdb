"""Delimited text files: values come back unchanged, whatever the separator, the quote and the borders of splits."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetscope.session import run_folder
from fleetscope.sources.delimited import read_delimited, write_delimited

#: Made-up texts with everything that delimited files trip over.
TEXTS = [None, "", " ", "a", '"', '""', ",", "a,b", '","', "\n", "\r\n", "x\r", "\n\n,\"\n", "\\", "\\\"", "'", "'\n'", ";", "é\n中", " ", "NULL", "1.5"]
SCHEMA = "n long, text string, raw binary, d double, at timestamp_ntz, ok boolean, `last one` string"


def _rows():
    at = dt.datetime(2026, 2, 1, 3, 4, 5, 67)
    rows = [(i, t, None if t is None else t.encode(), i / 7, at + dt.timedelta(microseconds=i), i % 2 == 0, TEXTS[-i]) for i, t in enumerate(TEXTS)]
    return rows + [(None,) * 7, *rows[:3]]


@pytest.mark.parametrize("separator, quote", [(",", '"'), (";", "'"), ("\t", "|"), (".", "-"), ("\\", "^"), ("]", "[")])
def test_values_return_unchanged(spark, separator, quote):
    rows, path = spark.createDataFrame(_rows(), SCHEMA).repartition(2), f"{run_folder(spark, 'test')}/rows"
    write_delimited(rows, path, separator, quote)
    back = read_delimited(spark, path, rows.schema, separator, quote)
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))


def test_quoted_fields_across_split_borders(spark):
    # Made-up records, many of which span lines, in one file that is read in hundreds of splits.
    choice = random.Random(5)
    made = [(i, "".join(choice.choice(["word ", "\n", '"', ",", "\r\n", "\n\n"]) for _ in range(choice.randrange(40)))) for i in range(3000)]
    rows, path = spark.createDataFrame(made, "n long, text string").coalesce(1), f"{run_folder(spark, 'test')}/rows"
    write_delimited(rows, path)
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, "1000")
        back = read_delimited(spark, path, rows.schema)
        assert spark.read.text(path).rdd.getNumPartitions() > 50
        assert sorted(map(tuple, back.collect())) == sorted(made)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_characters_that_cannot_separate(spark):
    for separator, quote in ((",", ","), ("\n", '"'), (",,", '"')):
        with pytest.raises(ValueError):
            write_delimited(spark.range(1), "unused", separator, quote)
