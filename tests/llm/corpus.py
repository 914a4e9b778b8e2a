"""Small test corpora. All text is synthetic, including the toxic and corrupted samples."""

import random
import re
import string
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": ["th", "er", "in", "ou", "and", "st", "ly", "ea", "wh", "ing"],
    "bb": ["ción", "que", "ar", "os", "ñ", "ll", "ado", "ue", "ez", "ra"],
    "cc": ["ко", "на", "ст", "ри", "ов", "ще", "ла", "мы", "ту", "же"],
}
TOXIC_WORDS = ["zorgbrain", "vexmuck", "gribbit", "flumpjaw"]
BOILERPLATE_LINE = "This notice is repeated in many documents of the corpus."
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row doc score kept keep_id n_tokens n_lines digest length prefix hash key pos col count node group size "
    "cluster lang_pred fingerprint toxic _key _salt _salts _bit _word _mask _code"
).split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words=60, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def generate_large_text():
    """Generate about 3 MB of text."""
    return "\n".join([generate_text(5000, 20_000)] * 28)


def add_toxic_words(text, seed):
    rng, words = random.Random(seed), text.split(" ")
    for toxic_word in rng.choices(TOXIC_WORDS, k=3):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def replace_words(text, *positions, mark="x"):
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def is_toxic(doc_id):
    return doc_id is not None and 0 <= doc_id < 150 and doc_id % 5 == 0


def make_edge_case_rows():
    """Return ``doc_id, text, lang`` rows: regular documents in three languages, followed by edge cases."""
    rows = []
    for doc_id in range(150):
        lang = list(SYLLABLES)[doc_id % 3]
        text = generate_text(doc_id, lang=lang)
        text = add_toxic_words(text, doc_id) if is_toxic(doc_id) else text
        rows.append(
            (
                doc_id,
                f"{text}\n \t{BOILERPLATE_LINE}\r" if doc_id % 12 == 0 else text,
                lang,
            )
        )
    base_text = generate_text(3)
    edge_cases = [
        None,
        "",
        " \t\n",
        "12 34 ?!",
        "a",
        "İß ÉTÉ",
        "İß éTÉ",
        "😀\x00 <|endoftext|> it's",
        base_text,
        base_text.upper(),
    ]
    edge_cases += [
        replace_words(base_text, 59),
        base_text.replace(" ", "  "),
        f"{BOILERPLATE_LINE.upper()}\n{BOILERPLATE_LINE}\n",
        "x" * 3000,
    ]
    edge_cases.append(
        "\n".join(
            BOILERPLATE_LINE if line_no % 70 == 1 else generate_text(-line_no, 12)
            for line_no in range(1500)
        )
    )
    rows += [(-1 - i, text, None) for i, text in enumerate(edge_cases)]
    rows += [
        rows[1],
        rows[1],
        (2, generate_text(900), "aa"),
        (None, generate_text(901), "aa"),
        (None, rows[4][1], "bb"),
    ]
    return [
        *rows,
        (None, None, None),
        (
            2**63 - 1,
            f"{BOILERPLATE_LINE}\n{generate_text(902)}\n{BOILERPLATE_LINE}",
            "aa",
        ),
    ]


def make_documents_table(rows):
    """Build an Arrow table of documents from ``doc_id, text`` rows with an optional ``lang``."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": rest[0] if rest else None,
            "n_chars": -1,
        }
        | {"source": None if doc_id is None else f"source {doc_id % 4}"}
        for doc_id, text, *rest in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def make_documents_df(spark, rows):
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    return spark.createDataFrame(make_documents_table(rows)).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], lit("mine"))
    )


def write(folder, rows):
    """Write the ``documents`` and ``labels`` tables. The labels include null, duplicate and orphaned rows."""
    labels = [(doc_id, int(is_toxic(doc_id))) for doc_id, *_ in rows[:150]] + [
        (0, 1),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    pq.write_table(make_documents_table(rows), folder / "documents.parquet")
    pq.write_table(
        pa.table(list(zip(*labels)), ["doc_id", "toxic"])[: 2 * len(rows)],
        folder / "labels.parquet",
    )
    return str(folder)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def in_fold(doc_id, fold, n_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold
