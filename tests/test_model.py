"""The learned sentence classifier: accuracy on held-out sentences, and its use as a scorer."""

from pyspark.sql import functions as F

from trendlab import schema
from trendlab.operators.sentiment import Lexicon, model_scorer
from trendlab.plans import batch, trend_job
from trendlab.schema import CELL_KEY
from trendlab.sources.tables import Tables


def test_trend_job_with_ones_own_scorer(spark, sf0001):
    lexicon_rows = batch.trend_momentum_batch(spark, sf0001)
    same = ["frequency", "trend_velocity", "trend_momentum"]
    got = batch.own_scorer_trends(spark, sf0001)
    assert sorted(map(tuple, got.select(*CELL_KEY, *same).collect())) == sorted(map(tuple, lexicon_rows.select(*CELL_KEY, *same).collect()))
    assert got.select("sentiment_score").distinct().count() > 10

    # The lexicon as a scorer of one's own gives the lexicon's rows.
    valences = {r.token: r.valence for r in Lexicon(Tables(spark, sf0001).sentiment_lexicon()).entries.collect()}

    def lexicon_model():
        from trendlab.functions.text import word_list

        return lambda sentences: [max(0, min(4, 2 + sum(valences.get(w, 0) for w in word_list(s)))) for s in sentences]

    rows = trend_job.trend_momentum(Tables(spark, sf0001).topic_messages(), model_scorer(lexicon_model))
    rounded = [F.round(c, 9) if c in ("sentiment_score", "trend_score") else F.col(c) for c in schema.TREND_COLUMNS]
    assert sorted(map(tuple, rows.select(rounded).collect())) == sorted(map(tuple, lexicon_rows.select(rounded).collect()))
