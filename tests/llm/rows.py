"""Small tables with odd rows, and plain versions of the word rules."""

import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PROSE = ("the river runs past seven old mills and turns north where the stone bridge once stood before a flood took "
         "it away in spring")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, extra=()):
    """Texts with nulls, blanks, repeats, a very long one, and a column that clashes with result names."""
    texts = [None, "", " \n\t ", "Word", PROSE, PROSE, PROSE.upper() + "!", PROSE.replace("seven", "eight"),
             (PROSE + "\n") * 12, " ".join(f"w{i}é" for i in range(30_000)), "한글 Ünï ’quoted’ <|endoftext|> don't 12½",
             *extra]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(None, "no id here", "x", 0), (4, PROSE, "x", 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, start long")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")
