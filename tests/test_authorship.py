"""Authors and repeated texts per hashtag, on made-up posts."""

from trendlab.operators.authorship import hashtag_authorship

POSTS = (
    "post_id long, created_at timestamp, received_at timestamp, lang string, user_id long, screen_name string,"
    " user_location string, text string, hashtags array<string>"
)


def _post(post_id, user_id, text, tags):
    return (post_id, None, None, "en", user_id, None, None, text, tags)


def test_shares_of_authors_and_texts(spark):
    posts = [
        _post(1, 1, "Live #a http://x/1", ["a"]),
        _post(2, 1, "Live  #a", ["A", "a"]),
        _post(3, None, "live #a", ["a", None, ""]),
        _post(3, None, "live #a", ["a", None, ""]),
        _post(4, None, "alone", ["É"]),
        _post(5, 2, "none", []),
    ]
    got = {r.hashtag: tuple(r)[1:] for r in hashtag_authorship(spark.createDataFrame(posts, POSTS)).collect()}
    assert got == {"a": (3, 1, 2 / 3, 2 / 3), "é": (1, 0, 0.0, 0.0)}
