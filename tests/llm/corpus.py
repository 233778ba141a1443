"""Small test corpora and helpers. All texts here are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import functions as F

from monthwise.sources.tables import literal_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns, and names that require quoting.
COLLIDING_COLUMNS = (
    "row_key _doc _hot repeated count position size kept dropped_lines a.b `q`".split()
)


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


class TextGenerator:
    """Generates random text with a Zipf-like word distribution, as in natural language."""

    def __init__(self, seed=1, vocabulary=4000):
        self.draw = random.Random(seed)
        lengths = [self.draw.randrange(2, 12) for _ in range(vocabulary)]
        self.vocabulary = [
            "".join(self.draw.choices(ascii_lowercase + "éñ", k=n)) for n in lengths
        ]

    def words(self, count):
        vocab_size = len(self.vocabulary)
        return [
            self.vocabulary[int(vocab_size ** self.draw.random()) - 1]
            for _ in range(count)
        ]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        """Return the text with random word substitutions and insertions."""
        tokens = text.split()
        for _ in range(num_edits):
            index = self.draw.randrange(len(tokens))
            tokens[index : index + self.draw.randrange(2)] = self.words(
                self.draw.randrange(1, 3)
            )
        return " ".join(tokens)


def edge_case_documents():
    """Return null, blank, very long and non-ASCII texts, null IDs, and duplicate IDs and rows."""
    generator = TextGenerator(9)
    shared_line = "Shared LINE with Émile 😀 in it, and more words"
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c\n"),
        (-2, "no\u00a0break\x85space \u2003 İ K\x00"),
        (-1, "x" * 100_000),
        (2**62, "\n".join([*(generator.text(12) for _ in range(2500)), shared_line])),
        (None, shared_line),
        (None, None),
        (-7, f"{shared_line}\nrepeated row"),
        (-7, f"{shared_line}\nrepeated row"),
        (-7, "repeated row\nbut with another text"),
    ]


def documents(spark, data, schema=DOCUMENTS_SCHEMA):
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    df = literal_table(spark, data, schema).coalesce(3)
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra")))


def connect_database(source):
    connection = duckdb.connect()
    for name in ("documents", "pages", "labels", "benchmark", "conversations"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
    return connection


def assert_no_python_udfs(df):
    assert not re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().sparkPlan().toString()
    )
