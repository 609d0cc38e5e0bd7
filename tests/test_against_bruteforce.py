"""Spark results against the plain-Python version of the same rules.

Runs on the sf0.01 tables and on the 'odd' tables (nulls, repeated rows and
keys, undecodable bytes), when that folder is present.
"""

import math
import os

import pytest

import bruteforce as BF
from table_folders import data_dir
from trendlab.plans import batch

SCALES = ["sf0.01"] + (["odd"] if os.path.isdir(data_dir("odd")) else [])


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def brute(scale):
    obs = BF.observations(scale)
    cells = BF.cells(obs)
    return {"obs": obs, "cells": cells, "rows": BF.trend_rows(cells), "ema": BF.ema_rows(cells)}


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_decode_messages(spark, scale):
    got = {
        (r.topic, r.shard, r.log_offset): (r.location, r.text)
        for r in batch.decode_messages(spark, scale).collect()
    }
    want = {}
    for r in BF.distinct_records(scale):
        d = BF.decode(r["value"])
        if d is not None:
            want[(r["topic"], r["shard"], r["log_offset"])] = d
    assert got == want


def test_extract_and_normalize_hashtags(spark, scale):
    got = sorted(
        (r.topic, r.shard, r.log_offset, r.token_pos, r.raw_tag, r.hashtag)
        for r in batch.normalize_hashtags(spark, scale).collect()
    )
    want = []
    for r in BF.distinct_records(scale):
        if BF.decode(r["value"]) is None:
            continue
        for pos, tok in BF.hashtag_tokens(r["value"]):
            want.append((r["topic"], r["shard"], r["log_offset"], pos, tok, BF.normalize_tag(tok)))
    assert got == sorted(want)


def test_parse_country(spark, scale):
    got = {(r.topic, r.shard, r.log_offset): r.country for r in batch.parse_country(spark, scale).collect()}
    want = {}
    for r in BF.distinct_records(scale):
        d = BF.decode(r["value"])
        if d is not None:
            want[(r["topic"], r["shard"], r["log_offset"])] = BF.country(d[0])
    assert got == want


def test_clean_text(spark, scale):
    got = {(r.topic, r.shard, r.log_offset): r.cleaned for r in batch.clean_text(spark, scale).collect()}
    want = {}
    for r in BF.distinct_records(scale):
        d = BF.decode(r["value"])
        if d is not None:
            want[(r["topic"], r["shard"], r["log_offset"])] = BF.clean(d[1])
    assert got == want


def test_message_sentiment(spark, scale):
    lex = BF.lexicon_map(scale)
    got = {
        (r.topic, r.shard, r.log_offset): (r.sentiment, r.sentiment_type)
        for r in batch.message_sentiment(spark, scale).collect()
    }
    assert got
    for r in BF.distinct_records(scale):
        d = BF.decode(r["value"])
        if d is None:
            continue
        s = BF.message_score(d[1], lex)
        g = got.pop((r["topic"], r["shard"], r["log_offset"]))
        assert close(g[0], s) and g[1] == BF.label(s)
    assert not got


def test_sliding_cells(spark, scale, brute):
    got = {
        (r.timestamp, r.hashtag, r.country): (r.frequency, r.sum_sentiment)
        for r in batch.sliding_cells(spark, scale).collect()
    }
    want = brute["cells"]
    assert set(got) == set(want)
    for k, (f, s) in got.items():
        assert f == want[k][0] and close(s, want[k][1])
    assert sum(f for f, _ in got.values()) == 4 * len(brute["obs"])


def test_trend_momentum_batch(spark, scale, brute):
    rows = batch.trend_momentum_batch(spark, scale).collect()
    want = brute["rows"]
    assert len(rows) == len(want)
    for r in rows:
        w = want[(r.timestamp, r.hashtag, r.country)]
        assert r.frequency == w["frequency"]
        assert r.sentiment_type == w["sentiment_type"]
        for c in ("sentiment_score", "trend_velocity", "trend_momentum", "trend_score"):
            assert close(getattr(r, c), w[c]), (c, r, w)
        assert 0.0 <= r.trend_score <= 1.0


def test_ema_frequency(spark, scale, brute):
    got = {(r.timestamp, r.hashtag, r.country): r.ema for r in batch.ema_frequency(spark, scale).collect()}
    assert set(got) == set(brute["ema"])
    for k, v in got.items():
        assert close(v, brute["ema"][k], 1e-9)


def test_sliding_cells_by_panes_equal_direct(spark, scale, brute):
    got = {
        (r.timestamp, r.hashtag, r.country): (r.frequency, r.sum_sentiment)
        for r in batch.sliding_cells_panes(spark, scale).collect()
    }
    want = brute["cells"]
    assert set(got) == set(want)
    for k, (f, s) in got.items():
        assert f == want[k][0] and close(s, want[k][1])


def test_hourly_rejections_add_up(spark, scale):
    per_hour = batch.hourly_rejections(spark, scale).groupBy("reason").sum("records").collect()
    total = {r[0]: r[1] for r in per_hour}
    direct = {r.reason: r["count"] for r in batch.rejected_messages(spark, scale).groupBy("reason").count().collect()}
    assert total == direct


def test_tag_sentiment_summary(spark, scale, brute):
    acc = {}
    for o in brute["obs"]:
        a = acc.setdefault(o["hashtag"], {"m": 0, "s": 0.0, "recs": set(), "cs": set()})
        a["m"] += 1
        a["s"] += o["sentiment"]
        a["recs"].add(o["key"])
        a["cs"].add(o["country"])
    got = {r.hashtag: r for r in batch.tag_sentiment_summary(spark, scale).collect()}
    assert set(got) == set(acc)
    for h, a in acc.items():
        g = got[h]
        assert (g.mentions, g.messages, g.countries) == (a["m"], len(a["recs"]), len(a["cs"]))
        assert close(g.mean_sentiment, a["s"] / a["m"])


def test_country_message_counts(spark, scale):
    acc = {}
    for r in BF.distinct_records(scale):
        d = BF.decode(r["value"])
        if d is None:
            continue
        hour = BF.epoch_us(r["ts"]) // 3_600_000_000 * 3600
        a = acc.setdefault((hour, BF.country(d[0])), [0, 0, set()])
        tags = [BF.normalize_tag(t) for _, t in BF.hashtag_tokens(r["value"])]
        a[0] += 1
        a[1] += len(tags)
        a[2].update(tags)
    got = {(r.hour_start, r.country): (r.messages, r.observations, r.hashtags) for r in batch.country_message_counts(spark, scale).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in acc.items()}


def test_sentiment_divergence(spark, scale, brute):
    pairs = set()
    for p in BF.read(scale, "tag_pairs"):
        a, b = p["hashtag_a"], p["hashtag_b"]
        if a is None or b is None:
            continue
        a, b = BF.strip_control(a), BF.strip_control(b)
        if not a or not b:
            continue
        pairs.add((a if a.startswith("#") else "#" + a, b if b.startswith("#") else "#" + b))
    by_tag = {}
    for (t, h, c), (_, _, s) in brute["cells"].items():
        by_tag.setdefault(h, {})[(t, c)] = s
    want = {}
    for a, b in pairs:
        for tc, sa in by_tag.get(a, {}).items():
            sb = by_tag.get(b, {}).get(tc)
            if sb is not None:
                want[(a, b, tc[0], tc[1])] = abs(sa - sb) / 2
    got = {(r.hashtag_a, r.hashtag_b, r.timestamp, r.country): r.divergence for r in batch.sentiment_divergence(spark, scale).collect()}
    assert set(got) == set(want) and len(want) > 0
    assert all(close(got[k], want[k]) for k in want)


def test_normalized_trend_score(spark, scale, brute):
    lo, hi = {}, {}
    for (t, h, c), row in brute["rows"].items():
        lo[t] = min(lo.get(t, row["trend_score"]), row["trend_score"])
        hi[t] = max(hi.get(t, row["trend_score"]), row["trend_score"])
    got = batch.normalized_trend_score(spark, scale).collect()
    assert len(got) == len(brute["rows"])
    for r in got:
        s = brute["rows"][(r.timestamp, r.hashtag, r.country)]["trend_score"]
        want = 0.5 if hi[r.timestamp] == lo[r.timestamp] else (s - lo[r.timestamp]) / (hi[r.timestamp] - lo[r.timestamp])
        assert close(r.normalized, want, 1e-7)


def test_rejected_messages(spark, scale):
    want = {}
    for r in BF.distinct_records(scale):
        reason = BF.rejection_reason(r["value"])
        if reason:
            want[(r["topic"], r["shard"], r["log_offset"])] = reason
    got = {(r.topic, r.shard, r.log_offset): r.reason for r in batch.rejected_messages(spark, scale).collect()}
    assert got == want


def test_worldwide_rollup(spark, scale, brute):
    world = {}
    for (t, h, c), (f, ssum, _) in brute["cells"].items():
        a = world.setdefault((t, h, "*"), [0, 0.0])
        a[0] += f
        a[1] += ssum
    cells = {k: (v[0], v[1], v[1] / v[0]) for k, v in world.items()}
    want = BF.trend_rows(cells)
    got = batch.worldwide_rollup(spark, scale).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.timestamp, r.hashtag, "*")]
        assert r.frequency == w["frequency"] and r.sentiment_type == w["sentiment_type"]
        for c in ("sentiment_score", "trend_velocity", "trend_momentum", "trend_score"):
            assert close(getattr(r, c), w[c])


def test_consistency_strength_zscore_history(spark, scale, brute):
    series = BF.keyed_series(brute["cells"])
    cons, strength, z, hist = {}, {}, {}, {}
    for (h, c), items in series.items():
        prev_f = prev_v = None
        vel = []
        for i, (t, f, s) in enumerate(items):
            n = sum(1 for (t2, _, _) in items if t - 60 <= t2 <= t)
            cons[(t, h, c)] = n / 5
            strength[(t, h, c)] = 0.4 * min(f / 100, 1) + 0.3 * abs(s - 2) / 2 + 0.3 * (n / 5)
            before = [x[1] for x in items[max(0, i - 5):i]]
            if len(before) < 2:
                z[(t, h, c)] = 0.0
            else:
                mean = sum(before) / len(before)
                sd = math.sqrt(sum((x - mean) ** 2 for x in before) / (len(before) - 1))
                z[(t, h, c)] = 0.0 if sd == 0 else (f - mean) / sd
            v = BF.velocity(f, prev_f)
            vel.append((t, f, v))
            hist[(t, h, c)] = vel[-5:]
            prev_f, prev_v = f, v
    for r in batch.tag_consistency(spark, scale).collect():
        assert close(r.consistency, cons[(r.timestamp, r.hashtag, r.country)])
    for r in batch.trend_strength(spark, scale).collect():
        assert close(r.strength, strength[(r.timestamp, r.hashtag, r.country)])
    zs = batch.frequency_zscore(spark, scale).collect()
    assert len(zs) == len(z)
    for r in zs:
        assert close(r.zscore, z[(r.timestamp, r.hashtag, r.country)])
    for r in batch.recent_history(spark, scale).collect():
        want = hist[(r.timestamp, r.hashtag, r.country)]
        assert [(x.timestamp, x.frequency) for x in r.history] == [(t, f) for t, f, _ in want]
        assert all(close(x.velocity, v) for x, (_, _, v) in zip(r.history, want))


def test_lifecycle_leaderboard_console(spark, scale, brute):
    rows = brute["rows"]
    life = {}
    for (t, h, c), w in rows.items():
        a = life.setdefault((h, c), {"first": t, "last": t, "cells": 0, "pf": 0, "ps": -1.0, "pt": None})
        a["first"], a["last"], a["cells"] = min(a["first"], t), max(a["last"], t), a["cells"] + 1
        a["pf"] = max(a["pf"], w["frequency"])
        if w["trend_score"] > a["ps"] or (w["trend_score"] == a["ps"] and t < a["pt"]):
            a["ps"], a["pt"] = w["trend_score"], t
    got = {(r.hashtag, r.country): r for r in batch.trend_lifecycle(spark, scale).collect()}
    assert set(got) == set(life)
    for k, a in life.items():
        g = got[k]
        assert (g.first_seen, g.last_seen, g.cells, g.peak_frequency, g.peak_timestamp) == (a["first"], a["last"], a["cells"], a["pf"], a["pt"])
    per_country = {}
    for (h, c), a in life.items():
        per_country.setdefault(c, []).append((-a["ps"], h.encode(), h, a["pt"]))
    want_board = {(c, i + 1): (h, pt) for c, lst in per_country.items() for i, (_, _, h, pt) in enumerate(sorted(lst)[:3])}
    got_board = {(r.country, r.rank): (r.hashtag, r.best_timestamp) for r in batch.country_leaderboard(spark, scale).collect()}
    assert got_board == want_board
    by_t = {}
    for (t, h, c), w in rows.items():
        if w["trend_score"] > 0.5:
            by_t.setdefault(t, []).append((-w["trend_score"], h.encode(), c.encode(), h, c))
    want_console = {(t, i + 1): (h, c) for t, lst in by_t.items() for i, (_, _, _, h, c) in enumerate(sorted(lst)[:10])}
    got_console = {(r.timestamp, r.rank): (r.hashtag, r.country) for r in batch.console_top_trends(spark, scale).collect()}
    assert got_console == want_console


def test_post_country_counts(spark, scale):
    from trendlab.operators.ingest import parse_keywords

    kws = parse_keywords(",".join(r["keyword"] for r in BF.read(scale, "track_keywords")))
    seen, counts = set(), {}
    for p in BF.read(scale, "feed_posts"):
        if p["post_id"] in seen:
            continue
        seen.add(p["post_id"])
        if p["lang"] != "en" or not p["hashtags"] or not any(k in p["text"].lower() for k in kws):
            continue
        loc = BF.strip_control(p["user_location"] or "")
        c = BF.country(loc or "UNKNOWN")
        counts[c] = counts.get(c, 0) + 1
    got = {r.country: r.posts for r in batch.post_country_counts(spark, scale).collect()}
    assert got == counts


def trend_type_of(v, m):
    if v > 0.5 and m > 0.1:
        return "EMERGING_POSITIVE"
    if v > 0.5 and m < -0.1:
        return "EMERGING_DECLINING"
    if v > 0.2:
        return "RISING"
    if v < -0.2:
        return "FALLING"
    if abs(v) < 0.1 and abs(m) < 0.05:
        return "STABLE"
    return "NEUTRAL"


def test_ingest_latency(spark, scale):
    hours = {}
    seen = set()
    for p in BF.read(scale, "feed_posts"):
        if p["post_id"] in seen:
            continue
        seen.add(p["post_id"])
        lag = (BF.epoch_us(p["received_at"]) - BF.epoch_us(p["created_at"])) / 1e6
        hours.setdefault(BF.epoch_us(p["created_at"]) // 3_600_000_000 * 3600, []).append(lag)
    got = {r.hour_start: r for r in batch.ingest_latency(spark, scale).collect()}
    assert set(got) == set(hours)
    for h, lags in hours.items():
        g, lags = got[h], sorted(lags)
        assert g.posts == len(lags) and close(g.mean_lag, sum(lags) / len(lags), 1e-9) and close(g.max_lag, lags[-1])
        target = math.ceil(0.95 * len(lags))
        ranks = [i + 1 for i, x in enumerate(lags) if x == g.p95_lag]
        assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * len(lags))


def test_hourly_timeline_and_distribution(spark, scale, brute):
    acc = {}
    for o in brute["obs"]:
        a = acc.setdefault((o["ts"] // 3_600_000_000 * 3600, o["hashtag"]), [0, 0.0, 0])
        a[0] += 1
        a[1] += o["sentiment"]
        a[2] += 1 if o["sentiment"] > 2.0 else 0
    got = {(r.hour_start, r.hashtag): r for r in batch.hashtag_sentiment_timeline(spark, scale).collect()}
    assert set(got) == set(acc)
    for k, (n, s, pos) in acc.items():
        assert got[k].mentions == n and close(got[k].mean_sentiment, s / n) and close(got[k].positive_share, pos / n)
    lex = BF.lexicon_map(scale)
    dist = {}
    for r in BF.distinct_records(scale):
        d = BF.decode(r["value"])
        if d is None:
            continue
        k = (BF.epoch_us(r["ts"]) // 3_600_000_000 * 3600, BF.label(BF.message_score(d[1], lex)))
        dist[k] = dist.get(k, 0) + 1
    assert {(r.hour_start, r.sentiment_type): r.messages for r in batch.sentiment_distribution(spark, scale).collect()} == dist


def test_top_k_reports(spark, scale, brute):
    rows = brute["rows"]
    order = sorted(rows, key=lambda k: (-rows[k]["trend_score"], k[1].encode(), k[2].encode(), k[0]))
    got = [(r.rank, r.timestamp, r.hashtag, r.country) for r in batch.top_trends_overall(spark, scale).orderBy("rank").collect()]
    assert got == [(i + 1, *order[i]) for i in range(min(10, len(order)))]
    usa = [k for k in order if k[2] == "USA"]
    got = [(r.rank, r.timestamp, r.hashtag, r.country) for r in batch.country_top_trends(spark, scale).orderBy("rank").collect()]
    assert got == [(i + 1, *usa[i]) for i in range(min(10, len(usa)))]


def test_type_counts_and_detection(spark, scale, brute):
    types = {k: trend_type_of(w["trend_velocity"], w["trend_momentum"]) for k, w in brute["rows"].items()}
    counts = {}
    for (t, _, _), ty in types.items():
        counts[(t, ty)] = counts.get((t, ty), 0) + 1
    assert {(r.timestamp, r.trend_type): r.cells for r in batch.trend_type_counts(spark, scale).collect()} == counts
    detected = {k for k, ty in types.items() if ty == "EMERGING_POSITIVE"}
    actual = {(r["window_end"], r["hashtag"], r["country"]) for r in BF.read(scale, "emerging_labels")}
    m = len(detected & actual)
    p = m / len(detected) if detected else 0.0
    rc = m / len(actual) if actual else 0.0
    f1 = 2 * p * rc / (p + rc) if p + rc else 0.0
    g = batch.detection_quality(spark, scale).first()
    assert (g.detected, g.actual, g.matched) == (len(detected), len(actual), m)
    assert close(g.precision, p) and close(g.recall, rc) and close(g.f1, f1)


def test_filters_of_trend_rows(spark, scale, brute):
    rows = brute["rows"]
    latest = max(t for t, _, _ in rows)
    want_recent = {k for k in rows if k[0] >= latest - 1800}
    assert {(r.timestamp, r.hashtag, r.country) for r in batch.recent_trends(spark, scale).collect()} == want_recent
    assert {(r.timestamp, r.hashtag, r.country) for r in batch.strong_trends(spark, scale).collect()} == {
        k for k, w in rows.items() if w["trend_score"] > 0.5
    }
    assert {(r.timestamp, r.hashtag, r.country) for r in batch.emerging_trends(spark, scale).collect()} == {
        k for k, w in rows.items() if w["trend_momentum"] > 0.5
    }
    assert {(r.timestamp, r.hashtag, r.country) for r in batch.country_trends(spark, scale).collect()} == {
        k for k in rows if k[2] == "USA"
    }


def test_read_topic_messages(spark, scale):
    got = {(r.topic, r.shard, r.log_offset): (r.key, r.value) for r in batch.read_topic_messages(spark, scale).collect()}
    want = {(r["topic"], r["shard"], r["log_offset"]): (r["key"], r["value"]) for r in BF.distinct_records(scale)}
    assert got == want


def test_sentences_and_classes(spark, scale):
    lex = BF.lexicon_map(scale)
    want_s, want_c = {}, {}
    for r in BF.distinct_records(scale):
        d = BF.decode(r["value"])
        if d is None:
            continue
        for i, s in enumerate(BF.sentences(BF.clean(d[1]))):
            k = (r["topic"], r["shard"], r["log_offset"], i)
            want_s[k] = (s, len(s))
            want_c[k] = (BF.sentence_class(s, lex), len(s))
    got_s = {(r.topic, r.shard, r.log_offset, r.sentence_no): (r.sentence, r.length) for r in batch.split_sentences(spark, scale).collect()}
    got_c = {(r.topic, r.shard, r.log_offset, r.sentence_no): (r["class"], r.length) for r in batch.sentence_sentiment(spark, scale).collect()}
    assert got_s == want_s and got_c == want_c


def test_tag_observations(spark, scale, brute):
    got = sorted(
        (r.topic, r.shard, r.log_offset, r.token_pos, r.hashtag, r.country, r.sentiment_type, round(r.sentiment, 9))
        for r in batch.tag_observations(spark, scale).collect()
    )
    want = sorted(
        (*o["key"], o["token_pos"], o["hashtag"], o["country"], BF.label(o["sentiment"]), round(o["sentiment"], 9))
        for o in brute["obs"]
    )
    assert got == want
