"""Small test corpora. All texts and their three languages are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka ri to mu sa ne yo ki ta ra".split(),
    "bb": "sch ung ber lich keit ver ach ein ö tz".split(),
    "cc": "пре ов ска ни ть ло зд ра вы ще".split(),
}
# Names that collide with intermediate and output columns, plus two that require quoting.
CONFLICTING_COLUMNS = [
    *"id row size count score ids spans items secrets shard slot host risk kept point head position".split(),
    *"word hash rare draw n_words contaminated license folder file segments decoded".split(),
    "Lang_Pred",
    "a.b",
    "odd `name`",
]


def words(rng: Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng: Random, count: int, lang: str = "aa") -> str:
    """Generate a text of ``count`` random words, twelve per line."""
    tokens = words(rng, count, lang)
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, whitespace-only, unusual Unicode, duplicate and very long texts."""
    return [
        None,
        "",
        " \t\n\v\f\r",
        "12 + 34 = 46 !",
        "x",
        "İstanbul ΟΔΟΣ Straße e\u0301 \u0301a J\u030c",
        "no\u00a0break\u2028line\u0085next\x1cfile\x00nul",
        "😀 少放盐 👩‍👩‍👧 don't  WE'LL",
        "twice over",
        "twice over",
        "again " * 3000,
        "z" * 50_000,
        generate_text(Random(0), 60_000),
    ]


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from ``texts`` with sequential IDs starting at 0."""
    return make_dataframe(
        spark,
        [
            (doc_id, text, "aa", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(rows: list, *replaced_columns: str) -> None:
    """Assert that column names are unique and that conflicting columns, except ``replaced_columns``, are unchanged."""
    for row in rows:
        assert len({name.lower() for name in row.__fields__}) == len(row)
        assert {
            row[name]
            for name in CONFLICTING_COLUMNS
            if name.lower() not in replaced_columns
        } == {"mine"}


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])
