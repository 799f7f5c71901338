"""Filter audit, whitening and personal data on rows made up for the tests, against brute-force versions."""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest

from ledgerline.llm import contour_eigen, filter_audit, personal_data, whitening

DOCS = "doc_id long, text string, lang string, mask int"


# ------------------------------------------------------------------ filter audit

def failures(rows):
    for i, text, lang, _ in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        again = i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in rows)
        yield lang or "", i, {k for k, failed in zip("ABCDE", (
            len(found) < 200, 100 * len(set(found)) < 50 * len(found), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), again)) if failed}


def test_audit_equals_filters_run_in_every_order(spark):
    rng, rows = random.Random(1), []
    for i in range(60):
        pool = [f"w{k}" for k in range(rng.choice([20, 400]))] + rng.choice([["LOUD"], ["a|b"], []]) * 9
        rows.append((i, " \t ".join(rng.choices(pool, k=rng.choice([30, 250]))), rng.choice(["de", None]), 5))
    rows += [(100 + i, rows[rng.randrange(9)][1], "de", 5) for i in range(9)]
    rows += [(None, rows[0][1], "de", 5), (7, rows[7][1], rows[7][2], 5), (200, None, "xx", 5), (201, "", "xx", 5)]
    labels = [(i, rng.randrange(2), rng.randrange(2)) for i in range(0, 110, 2)] + [(None, 1, 1), (4, None, 1)]
    good, toxic = ({r[0] for r in labels if r[k] == 1 and r[0] is not None} for k in (1, 2))
    out = filter_audit.filter_audit(spark.createDataFrame(rows, DOCS),
                                    spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in out}
    marked = list(failures(rows))
    parts = {p for p, *_ in marked}
    assert len(out) == len(found) == 600 * len(parts)
    for part in parts:
        own, share = [m for m in marked if m[0] == part], dict.fromkeys("ABCDE", 0)
        seen = {}
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, k in enumerate(order, 1):
                gone = [m for m in left if k in m[2]]
                left = [m for m in left if k not in m[2]]
                share[k] += len(gone)
                seen[order, step] = (len(left), len(gone), sum(k in m[2] for m in own) - len(gone),
                                     sum(m[2] == {k} for m in own), sum(m[1] in good for m in gone),
                                     sum(m[1] in toxic for m in gone))
        for (order, step), expected in seen.items():
            assert found[part, order, step] == (*expected, share[order[step - 1]]), (part, order, step)


def test_audit_of_nothing(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_audit(spark.createDataFrame([], DOCS), labels).count() == 0


# ------------------------------------------------------------------ whitening

@pytest.mark.parametrize("spectrum", [
    lambda n: np.arange(1.0, n + 1), lambda n: np.r_[[7.0] * 6, np.linspace(0, 1, n - 6)],
    lambda n: np.r_[[3.0, 2.0], np.zeros(n - 2)], lambda n: 1 + np.linspace(0, 1e-3, n), np.zeros])
def test_contour_finds_the_largest_eigenvalues(spectrum):
    n = 40
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((n, n)))
    matrix = turn * spectrum(n) @ turn.T
    values, columns = contour_eigen.largest_eigenpairs((matrix + matrix.T) / 2, 4)
    expected = np.sort(spectrum(n))[::-1][:4]
    assert np.allclose(values, expected[expected > 0], rtol=1e-12)
    assert np.allclose(columns.T @ columns, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ columns, columns * values, atol=1e-12)


def test_inertia_counts():
    matrix = np.random.default_rng(3).standard_normal((12, 12))
    matrix = matrix + matrix.T
    values = np.linalg.eigvalsh(matrix)
    for shift in (-9.0, -1.0, 0.0, 0.7, 9.0):
        assert contour_eigen.count_above(*contour_eigen.tridiagonal(matrix), shift) == (values > shift).sum()


def test_whitening_matches_a_direct_solution(spark):
    rng = np.random.default_rng(4)
    sound = (rng.standard_normal((200, 6)) @ np.diag([4, 3, 2, 1.5, 1, 0.5]) @ rng.standard_normal((6, 6))).tolist()
    sound += [sound[0]] * 50  # copies don't weigh more
    odd = [None, [], [None] + [1.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, 1) for i, v in enumerate(sound + odd)]
    out = whitening.whiten(spark.createDataFrame(rows, "id long, vector array<double>, n int")).collect()
    x = np.floor(np.array(sound) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = (fit - sums / n).T @ (fit - sums / n) / n
    values, columns = (a[..., ::-1][..., :4] for a in np.linalg.eigh(covariance))
    expected = (x - sums / n) @ columns / np.sqrt(values)
    assert len(out) == 4 * len(sound)
    turned = np.sign([next(r.whitened for r in out if (r.id, r.component) == (0, k + 1)) for k in range(4)] / expected[0])
    for r in out:
        k = r.component - 1
        assert r.n == n and r.deviation == ((n * x[r.id] - sums) ** 2).sum() and r.identity_error < 1e-9
        assert math.isclose(r.whitened * turned[k], expected[r.id, k], abs_tol=1e-8)
        assert math.isclose(r.explained, values[k] / np.trace(covariance), rel_tol=1e-9)


def test_whitening_without_variance_or_rows(spark):
    kind = "id long, vector array<float>"
    assert whitening.whiten(spark.createDataFrame([], kind)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)).count() == 0


# ------------------------------------------------------------------ personal data

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(digits[::-1]))
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m.group().split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and total % 10 == 0 or kind == 3 and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_seeds_equal_the_plain_patterns():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice("a@.-+ 01239(é") for _ in range(rng.randrange(40)))
        assert personal_data.seed_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 10 ** 6 + "@", "1" * 10 ** 6, "1." * 10 ** 6, "a@" * 10 ** 6, "111111a" * 10 ** 5,
                                  "+1" + "(" * 10 ** 6])
def test_long_words_take_no_longer_than_long_texts(text):
    assert len(personal_data.other_spans(text, personal_data.seed_spans(text))) <= 1


def test_contexts_reveal_identifiers_without_a_pattern(spark):
    rng, rows = random.Random(6), []  # numbers and names made up for the test
    for i in range(80):
        number = (f"+49 {rng.randrange(100, 999)} {rng.randrange(10 ** 6, 10 ** 7)}" if i % 2
                  else f"{rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}")
        rows.append((i, f"the news of the day. My phone: {number} is on from {rng.randrange(1000, 3000)} on"))
    rows += [(100 + i, f"the order 20{i:05d} was of the news") for i in range(40)] + [(None, None), (None, "a@b.org"), (7, "")]
    out = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows[:-3])
    assert len(out) == len(rows)
    for r in out:
        if r.doc_id is not None and r.spans:
            start, end = map(int, r.spans.split(":")[1:])
            assert re.search(r"phone: (.+?) is", texts[r.doc_id]).span(1) == (start, end)
            assert (r.n_by_context, r.n_phone) == ((0, 1) if r.doc_id % 2 else (1, 0))
    assert sum(r.n_by_context for r in out) == 40
    assert [r.n_email for r in out if r.doc_id is None] in ([0, 1], [1, 0])
    assert {r.base_sha256 for r in out if r.doc_id == 100} == {hashlib.sha256(b"").hexdigest()}


def test_no_documents_no_rows(spark):
    assert personal_data.personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
