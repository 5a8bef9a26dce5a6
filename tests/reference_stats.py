"""Plain-Python statistics used as independent references in the tests."""

from __future__ import annotations

import math


def _betacf(a: float, b: float, x: float) -> float:
    # Continued fraction for the incomplete beta function (modified Lentz method).
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def reg_beta(x: float, a: float, b: float) -> float:
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbeta) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbeta) * _betacf(b, a, 1.0 - x) / b


def t_cdf(t: float, dof: float) -> float:
    half = 0.5 * reg_beta(dof / (dof + t * t), dof / 2.0, 0.5)
    return half if t < 0 else 1.0 - half


def norm_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def mean(xs):
    return sum(xs) / len(xs)


def var(xs):
    m = mean(xs)
    return sum((x - m) ** 2 for x in xs) / (len(xs) - 1)


def student(a, b):
    na, nb = len(a), len(b)
    dof = na + nb - 2
    sp = ((na - 1) * var(a) + (nb - 1) * var(b)) / dof
    return (mean(a) - mean(b)) / math.sqrt(sp * (1 / na + 1 / nb)), dof


def welch(a, b):
    wa, wb = var(a) / len(a), var(b) / len(b)
    t = (mean(a) - mean(b)) / math.sqrt(wa + wb)
    dof = (wa + wb) ** 2 / (wa * wa / (len(a) - 1) + wb * wb / (len(b) - 1))
    return t, dof


def mann_whitney(a, b, alternative):
    values = sorted([(v, 0) for v in a] + [(v, 1) for v in b])
    ranks, i = [], 0
    while i < len(values):
        j = i
        while j < len(values) and values[j][0] == values[i][0]:
            j += 1
        mid = (i + 1 + j) / 2.0
        ranks += [(mid, g) for _, g in values[i:j]]
        i = j
    na, nb = len(a), len(b)
    n = na + nb
    u_a = sum(r for r, g in ranks if g == 0) - na * (na + 1) / 2
    counts = {}
    for v, _ in values:
        counts[v] = counts.get(v, 0) + 1
    ties = sum(t ** 3 - t for t in counts.values())
    sigma = math.sqrt(na * nb / 12 * ((n + 1) - ties / (n * (n - 1))))
    mu = na * nb / 2
    if alternative == "less":
        return u_a, norm_cdf((u_a - mu + 0.5) / sigma)
    if alternative == "greater":
        return u_a, 1 - norm_cdf((u_a - mu - 0.5) / sigma)
    big = max(u_a, na * nb - u_a)
    return u_a, min(1.0, 2 * (1 - norm_cdf((big - mu - 0.5) / sigma)))
