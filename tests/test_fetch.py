"""The vendor fetch loop against an in-process fake transport (no network)."""

from pricebook.sources.vendor import fetch_daily_closes, landed_outcomes
from tests.rows import D


class ScriptedTransport:
    """Answers each request path from a fixed script, one scripted response per call (made up for the test)."""

    SCRIPT = {
        "OK": [(200, '{"results":[{"c":12.346},{"c":99}]}')],
        "TEXT": [(200, '{"results":[{"c":"7.5"}]}')],
        "THROTTLED": [(429, '{"status":"ERROR"}'), (200, '{"results":[{"c":3.0}]}')],
        "BLOCKED": [(429, None), (429, None)],
        "EMPTY": [(200, '{"results":[]}')],
        "BROKEN": [(200, '{"results":[{"c":')],
    }

    def __init__(self):
        self.seen = {}

    def get(self, request):
        ticker = request["request_path"].split("/")[4]
        n = self.seen.get(ticker, 0)
        self.seen[ticker] = n + 1
        return self.SCRIPT[ticker][n]


# The fetch runs in Python worker processes: waits are appended to a file the test reads.
WAIT_LOG = {"path": None}


def record_wait(seconds):
    with open(WAIT_LOG["path"], "a", encoding="utf-8") as f:
        f.write(f"{seconds}\n")


def logged_waits():
    with open(WAIT_LOG["path"], encoding="utf-8") as f:
        return [float(x) for x in f.read().split()]


def test_fetch_loop(spark, scratch_dir):
    WAIT_LOG["path"] = scratch_dir + "/waits.txt"
    planned = spark.createDataFrame(
        [(t, D(2022, 1, 3)) for t in ScriptedTransport.SCRIPT] + [("OK", D(2022, 1, 3))],
        "request_symbol string, date date")
    landed = fetch_daily_closes(planned, ScriptedTransport, scratch_dir + "/landed", sleep=record_wait)
    got = {r["request_symbol"]: (r["attempts"], r["status"], r["price"]) for r in landed_outcomes(landed).collect()}
    assert got == {
        "OK": (1, 200, 12.35), "TEXT": (1, 200, 7.5), "THROTTLED": (2, 200, 3.0), "BLOCKED": (2, 429, None),
        "EMPTY": (1, 200, None), "BROKEN": (1, 200, None),
    }
    assert landed.count() == 8
    # The same rows land again on a second read: the calls are not repeated.
    assert landed.count() == 8
    # Two throttled first attempts, each followed by one 60 s wait.
    assert logged_waits() == [60.0, 60.0]


def test_requests_are_spaced_for_the_quota(spark, scratch_dir):
    WAIT_LOG["path"] = scratch_dir + "/waits.txt"
    planned = spark.createDataFrame([("OK", D(2022, 1, 3)), ("TEXT", D(2022, 1, 3)), ("EMPTY", D(2022, 1, 3))],
                                    "request_symbol string, date date")
    fetch_daily_closes(planned, ScriptedTransport, scratch_dir + "/landed", sleep=record_wait,
                       requests_per_minute=5)
    # One task, five requests a minute: 12 s between consecutive calls, none before the first.
    assert logged_waits() == [12.0, 12.0]


def test_http_transport_builds_the_url_and_keeps_the_key_inside(monkeypatch):
    import io
    import urllib.error

    from pricebook.sources import vendor

    seen = []

    class Answer(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(url, timeout):
        seen.append((url, timeout))
        if "BAD" in url:
            raise urllib.error.HTTPError(url, 429, "quota", {}, io.BytesIO(b'{"status":"ERROR"}'))
        if "DOWN" in url:
            raise urllib.error.URLError("connection refused")
        return Answer(b'{"results":[{"c":1.5}]}')

    monkeypatch.setattr(vendor.urllib.request, "urlopen", fake_urlopen)
    # The key below is made up for the test.
    transport = vendor.HttpTransport("https://quotes.example", "not-a-real-key", timeout=5)
    ok = transport.get({"request_path": "/v2/aggs/ticker/AB/range/1/day/2022-01-03/2022-01-03"})
    assert ok == (200, '{"results":[{"c":1.5}]}')
    assert seen[0] == ("https://quotes.example/v2/aggs/ticker/AB/range/1/day/2022-01-03/2022-01-03"
                       "?apiKey=not-a-real-key", 5)
    assert transport.get({"request_path": "/v2/aggs/ticker/BAD/range/1/day/2022-01-03/2022-01-03"}) == (
        429, '{"status":"ERROR"}')
    down = transport.get({"request_path": "/v2/aggs/ticker/DOWN/range/1/day/2022-01-03/2022-01-03"})
    assert down == (vendor.NO_ANSWER, None)
