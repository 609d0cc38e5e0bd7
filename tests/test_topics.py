"""Topics of hashtags against a plain version."""

import itertools
from collections import Counter

from table_folders import data_dir

from trendlab.operators.topics import hashtag_topics
from trendlab.plans import batch
from trendlab.sources.tables import Tables


def plain_topics(posts):
    tags = [sorted({t.lower() for t in found if t}) for found in dict(posts).values()]
    single = Counter(t for post in tags for t in post)
    pairs = Counter(p for post in tags for p in itertools.combinations(post, 2))
    topic = {}
    for (a, b), n in pairs.items():
        if n >= 3 and n * len(tags) >= 3 * single[a] * single[b]:
            for old, new in [(topic.setdefault(b, b), topic.setdefault(a, a))]:
                topic = {t: new if name == old else name for t, name in topic.items()}
    members = Counter(topic.values())
    smallest = {name: min((t for t in topic if topic[t] == name), key=str.encode) for name in members}
    return {(t, smallest[name], members[name], single[t]) for t, name in topic.items()}


def test_topics_equal_the_plain_ones(spark, sf001):
    for tables in (sf001, data_dir("odd")):
        posts = [(r.post_id, r.hashtags or []) for r in Tables(spark, tables).feed_posts().select("post_id", "hashtags").collect()]
        got = [tuple(r) for r in batch.hashtag_topics(spark, tables).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_topics(posts) != set()


def test_a_chain_of_related_hashtags_is_one_topic(spark):
    posts = [(i, [f"t{i // 3 % 30:02}", f"T{i // 3 % 30 + 1:02}"]) for i in range(90)] + [(100 + i, None) for i in range(50)]
    got = hashtag_topics(spark.createDataFrame(posts, "post_id long, hashtags array<string>")).collect()
    assert len(got) == 31 and {(r.topic, r.topic_size) for r in got} == {("t00", 31)}


def test_no_related_hashtags(spark):
    assert hashtag_topics(spark.createDataFrame([(1, ["a", "b"])], "post_id long, hashtags array<string>")).isEmpty()
