"""A small seed dataset of labelled URLs, for users who do not have reviewed training data yet.

The URLs are synthetic. Both classes use the same templates, so they differ only in their topic keywords.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words that are typical of gambling, adult, pharmacy, advertising, spam, piracy and fraud sites.
BLOCKED_TOPICS = """
    casino poker slots roulette jackpot bets betting lottery bookmaker
    adult porn xxx escort nude webcam erotic hookup
    pills viagra cialis steroids noprescription
    ads adserver tracker tracking popunder clickbait affiliate
    spam linkfarm backlinks bulkmail
    warez keygen torrent cracked
    payday replica giveaway getrich phishing
""".split()

# Words that are typical of news, reference, science, public, hobby and business sites.
ALLOWED_TOPICS = """
    news daily herald journal times gazette radio magazine weather review
    wiki library archive museum history dictionary atlas books poetry language
    university school research science physics biology medicine health climate ocean
    city council government court transport railway statistics charity parish hospital
    recipes kitchen garden travel hiking cycling music cinema theatre photo chess football family
    software developer docs manual forum support design studio market finance energy tools bakery hotel
""".split()

# Most site names carry no signal. These synthetic names train the model to treat unknown names as benign.
_SYLLABLES = "al bri cor den eth fal gor hin ist jun kel lom".split()
_NEUTRAL_NAMES = [first + second for first in _SYLLABLES for second in _SYLLABLES]

_FILLERS = "online world best top my hub zone net club now plus".split()
_URL_TEMPLATES = (
    "https://www.{0}.example.com/",
    "https://{0}-{1}.example.org/en/{n}",
    "http://blog.{1}-{0}.example.net/de/{n}.html",
    "https://m.the{0}{n}.example.org/fr/{1}/",
    "http://{0}{1}.example.net/es/index.html",
    "https://site{n}.example.com/{0}/{1}-{n}",
)


def build_seed_urls(spark: SparkSession) -> DataFrame:
    """Return one row per keyword and URL template, with columns ``url`` and ``blocked``."""
    lines = [
        f"{template.format(keyword, _FILLERS[(i + j) % len(_FILLERS)], n=37 * i + j)} {blocked}"
        for keywords, blocked in (
            (BLOCKED_TOPICS, True),
            (ALLOWED_TOPICS, False),
            (_NEUTRAL_NAMES, False),
        )
        for i, keyword in enumerate(keywords)
        for j, template in enumerate(_URL_TEMPLATES)
    ]
    lines_df = spark.range(1, numPartitions=1).select(
        F.explode(F.split(F.lit("\n".join(lines)), "\n")).alias("line")
    )
    return lines_df.selectExpr(
        "split_part(line, ' ', 1) AS url",
        "boolean(split_part(line, ' ', 2)) AS blocked",
    )
