"""lectern: a Spark-native engine for a catalog of recorded talks.

It builds keyed catalog documents and "watch next" candidate lists from raw
talk exports, answers tag searches and recommendation requests for whole
tables of requests at once, and runs the reporting, graph, text and
streaming jobs that sit around that catalog.
"""

TOPICS = ("society", "politics", "economics", "health", "sustainability")
"""The five topic tags a talk must carry to enter the watch-next table."""

TOPIC_WEIGHTS = {
    # Weight of each topic tag in a recommendation score; any other tag weighs 0.
    "society": 10,
    "politics": 9,
    "economics": 8,
    "health": 6,
    "sustainability": 8,
}

DEFAULT_PAGE = 1
DEFAULT_PAGE_SIZE = 10
CLIENT_PAGE_SIZE = 4
HOME_TALK_ID = "100007"
"""The talk the mobile client requests on every start."""
