"""Pandas and numpy functions that Spark runs inside tasks (``applyInPandas``).

They use only numpy and pandas, and this module is registered to be pickled by value, so
executors run them without having the package installed.
"""

from __future__ import annotations

import sys
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle


def ewma_variance(pdf: pd.DataFrame, decay: float, value: str, out: str) -> pd.DataFrame:
    """Add ``out``: sqrt of v_k = decay * v_(k-1) + (1 - decay) * x_k^2 with v_1 = x_1^2, over
    ``value`` in the frame's ``bin`` order."""
    pdf = pdf.sort_values("bin")
    variance = (pdf[value] ** 2).ewm(alpha=1 - decay, adjust=False).mean()
    return pdf.assign(**{out: np.sqrt(variance.to_numpy())})


def smoothed_indicators(pdf: pd.DataFrame, period: int = 14) -> pd.DataFrame:
    """Add rsi, atr, macd and macd_signal to one market's bars (high, low, close), in ``bin`` order.

    Rises, falls and true ranges start with the second bar. Their smoothed value is the mean of the
    first ``period`` of them, then moves 1/``period`` of the way to each further one.
    """
    pdf = pdf.sort_values("bin", ignore_index=True)
    close, before = pdf["close"], pdf["close"].shift()

    def smoothed(values: pd.Series) -> pd.Series:
        start = values[1 : period + 1].mean() if len(values) > period else np.nan
        values = values.where(values.index > period, start)[period:]
        return values.ewm(alpha=1 / period, adjust=False).mean().reindex(pdf.index)

    up, down = smoothed((close - before).clip(lower=0)), smoothed((before - close).clip(lower=0))
    moved = (up + down).where(up + down > 0)
    spread = np.maximum(pdf["high"], before) - np.minimum(pdf["low"], before)
    macd = close.ewm(span=12, adjust=False).mean() - close.ewm(span=26, adjust=False).mean()
    signal = macd.ewm(span=9, adjust=False).mean()
    return pdf.assign(rsi=100 * up / moved, atr=smoothed(spread), macd=macd, macd_signal=signal)


def _first_close(totals_from, n: int, start: int) -> int:
    """First index j >= start whose running totals since ``start`` close a bar, or -1.

    ``totals_from(start, end)`` returns a boolean array over ``[start, end)`` marking where a bar
    started at ``start`` would close. The search looks ahead in growing windows, so finding a
    bar of length L costs O(L) work rather than a pass over the rest of the series.
    """
    width = 64
    while True:
        end = min(n, start + width)
        hit = np.flatnonzero(totals_from(start, end))
        if hit.size:
            return start + int(hit[0])
        if end == n:
            return -1
        width *= 4


def _running(values: np.ndarray, carried: float) -> np.ndarray:
    """Running sums of ``values`` added one by one onto ``carried``, in input order."""
    return np.cumsum(np.concatenate(([carried], values)))[1:]


def _scan_bars(n: int, closes_at) -> tuple[np.ndarray, np.ndarray]:
    """Walk the bars of ``n`` rows. ``closes_at(start, end, first)`` marks where a bar begun at
    ``start`` would close over ``[start, end)``; ``first`` says the bar continues the totals
    carried in from earlier rows. Returns the bar number of each row, counted from 0, and the
    rows that close a bar."""
    numbers = np.empty(n, dtype=np.int64)
    closes = np.zeros(n, dtype=bool)
    start, bar = 0, 0
    while start < n:
        first = start == 0
        close = _first_close(lambda s, e: closes_at(s, e, first), n, start)
        stop = n if close < 0 else close + 1
        numbers[start:stop] = bar
        if close >= 0:
            closes[close] = True
        start, bar = stop, bar + 1
    return numbers, closes


def _open_rows(numbers: np.ndarray, closes: np.ndarray) -> slice:
    """Rows of the bar still open after the last row (empty when the last row closes a bar)."""
    if not len(numbers) or closes[-1]:
        return slice(len(numbers), len(numbers))
    return slice(int(np.searchsorted(numbers, numbers[-1])), len(numbers))


def imbalance_scan(
    signed: np.ndarray, threshold: float, carried: float = 0.0
) -> tuple[np.ndarray, np.ndarray, float]:
    """Imbalance bars over ``signed``: a bar closes at, and including, the first row where the
    absolute running total since the bar's start reaches ``threshold``; the next row starts a
    new bar. The first bar continues the open total ``carried``. Returns bar numbers from 0, the
    closing rows, and the total of the bar left open."""
    numbers, closes = _scan_bars(
        len(signed),
        lambda s, e, first: np.abs(_running(signed[s:e], carried if first else 0.0)) >= threshold,
    )
    rows = _open_rows(numbers, closes)
    if rows.start == rows.stop:
        return numbers, closes, 0.0 if len(numbers) else carried
    base = carried if rows.start == 0 else 0.0
    return numbers, closes, float(_running(signed[rows], base)[-1])


def runs_scan(
    buys: np.ndarray, sells: np.ndarray, threshold: float, carried: tuple[float, float] = (0.0, 0.0)
) -> tuple[np.ndarray, np.ndarray, tuple[float, float]]:
    """Runs bars: a bar closes at, and including, the first row where the larger of its running
    buy and sell totals reaches ``threshold``. The first bar continues the open totals
    ``carried``. Returns bar numbers from 0, the closing rows and the open bar's totals."""

    def closes_at(s, e, first):
        cb, cs = carried if first else (0.0, 0.0)
        return np.maximum(_running(buys[s:e], cb), _running(sells[s:e], cs)) >= threshold

    numbers, closes = _scan_bars(len(buys), closes_at)
    rows = _open_rows(numbers, closes)
    if rows.start == rows.stop:
        return numbers, closes, (0.0, 0.0) if len(numbers) else carried
    cb, cs = carried if rows.start == 0 else (0.0, 0.0)
    return numbers, closes, (float(_running(buys[rows], cb)[-1]), float(_running(sells[rows], cs)[-1]))


def imbalance_bar_numbers(signed: np.ndarray, threshold: float) -> np.ndarray:
    """Bar number of each row for imbalance bars over one whole series."""
    return imbalance_scan(signed, threshold)[0]


def runs_bar_numbers(buys: np.ndarray, sells: np.ndarray, threshold: float) -> np.ndarray:
    """Bar number of each row for runs bars over one whole series."""
    return runs_scan(buys, sells, threshold)[0]


class AdaptiveState:
    """Running expectations of adaptive imbalance bars and the bar left open.

    E[T] (expected bar length) and E[b] (expected sign) are exponentially weighted averages,
    with weight ``alpha``, of the lengths and mean signs of earlier bars. The open bar keeps the
    threshold fixed when it started, its length and its sign total.
    """

    def __init__(self, expected_len: float, expected_sign: float, alpha: float, min_threshold: float):
        self.expected_len, self.expected_sign = expected_len, expected_sign
        self.alpha, self.min_threshold = alpha, min_threshold
        self.open_len, self.open_sum, self.open_limit = 0, 0.0, None

    def limit(self) -> float:
        return max(self.min_threshold, self.expected_len * abs(self.expected_sign))


def adaptive_imbalance_scan(signs: np.ndarray, state: AdaptiveState) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Adaptive tick imbalance bars over ``signs``, continuing ``state`` (updated in place).

    A bar closes once |sum of its signs| reaches max(min_threshold, E[T] * |E[b]|), with the
    expectations as they stood when the bar started; closing a bar updates them with its length
    and mean sign. Returns bar numbers from 0, the threshold in force and the closing rows.
    """
    n = len(signs)
    numbers = np.empty(n, dtype=np.int64)
    limits = np.empty(n, dtype=np.float64)
    closes = np.zeros(n, dtype=bool)
    start, bar = 0, 0
    while start < n:
        if state.open_limit is None:
            state.open_limit, state.open_len, state.open_sum = state.limit(), 0, 0.0
        limit, carried = state.open_limit, state.open_sum
        close = _first_close(lambda s, e: np.abs(_running(signs[s:e], carried)) >= limit, n, start)
        stop = n if close < 0 else close + 1
        numbers[start:stop] = bar
        limits[start:stop] = limit
        state.open_len += stop - start
        state.open_sum = float(_running(signs[start:stop], carried)[-1])
        if close >= 0:
            closes[close] = True
            a = state.alpha
            state.expected_len = a * state.open_len + (1 - a) * state.expected_len
            state.expected_sign = a * (state.open_sum / state.open_len) + (1 - a) * state.expected_sign
            state.open_limit = None
            bar += 1
        start = stop
    return numbers, limits, closes


def adaptive_imbalance_bar_numbers(
    signs: np.ndarray, initial_length: float, alpha: float, min_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Adaptive imbalance bars over one whole series: E[T] starts at ``initial_length`` and E[b]
    at the mean sign of the first ``initial_length`` rows. Returns bar numbers and thresholds."""
    head = signs[: max(1, int(initial_length))]
    state = AdaptiveState(float(initial_length), float(np.mean(head)) if len(head) else 0.0, alpha, min_threshold)
    numbers, limits, _ = adaptive_imbalance_scan(signs, state)
    return numbers, limits


class _TickOrder:
    """Checks that batches of one market arrive in tick order (timestamp, then seq)."""

    def __init__(self):
        self.last = None

    def check(self, pdf: pd.DataFrame) -> None:
        if not len(pdf):
            return
        ts = pdf["timestamp"].to_numpy(dtype=np.int64)
        seq = pdf["seq"].to_numpy(dtype=np.int64)
        if self.last is not None:
            ts, seq = np.concatenate(([self.last[0]], ts)), np.concatenate(([self.last[1]], seq))
        dt = np.diff(ts)
        if not ((dt > 0) | ((dt == 0) & (np.diff(seq) >= 0))).all():
            raise ValueError("trades of a market must arrive in tick order")
        self.last = (ts[-1], seq[-1])


def _weights(pdf: pd.DataFrame, weight: str | None) -> np.ndarray:
    if weight is None:
        return np.ones(len(pdf))
    return pdf[weight].fillna(0.0).to_numpy(dtype=np.float64)


def imbalance_step(pdf: pd.DataFrame, weight: str | None, threshold: float, open_totals: tuple) -> tuple:
    """``imbalance_scan`` of ``sign`` times ``weight`` (1 when None; null weights count 0), with the open
    bar's totals as a pair like those of runs bars."""
    signed = pdf["sign"].to_numpy(dtype=np.float64) * _weights(pdf, weight)
    numbers, closes, carried = imbalance_scan(signed, threshold, open_totals[0])
    return numbers, closes, (carried, 0.0)


def runs_step(pdf: pd.DataFrame, weight: str | None, threshold: float, open_totals: tuple) -> tuple:
    """``runs_scan`` of buyer- (sign 1) and seller-initiated (sign -1) counts or weights."""
    signs, w = pdf["sign"].to_numpy(), _weights(pdf, weight)
    return runs_scan(np.where(signs == 1, w, 0.0), np.where(signs == -1, w, 0.0), threshold, open_totals)


#: What is known of a chunk of trades before its first: the open bar's totals, and the number of that bar.
ENTRY = ["open_a", "open_b", "first_bar"]


def label_chunk(batches: Iterator[pd.DataFrame], step) -> Iterator[pd.DataFrame]:
    """Add ``bar_no`` and ``closes`` to a chunk of one market's trades, streamed in tick order, whose rows hold
    its ``ENTRY``. Only the open bar's totals are kept between batches."""
    order, totals, bar = _TickOrder(), None, 0
    for pdf in batches:
        if not len(pdf):
            continue
        order.check(pdf)
        if totals is None:
            totals, bar = tuple(pdf[ENTRY[:2]].iloc[0].astype(float)), int(pdf[ENTRY[2]].iloc[0])
        numbers, closes, totals = step(pdf, totals)
        yield pdf.drop(columns=[*ENTRY, "chunk"]).assign(bar_no=bar + numbers, closes=closes)
        bar += int(closes.sum())


def chunk_end(batches: Iterator[pd.DataFrame], step, key: list[str]) -> Iterator[pd.DataFrame]:
    """One row per chunk: its ``key``, the totals of the bar left open after it, and how many bars close in it."""
    order, totals, closed = _TickOrder(), None, 0
    for pdf in batches:
        if not len(pdf):
            continue
        order.check(pdf)
        if totals is None:
            totals, named = tuple(pdf[ENTRY[:2]].iloc[0].astype(float)), pdf[key].iloc[:1]
        _, closes, totals = step(pdf, totals)
        closed += int(closes.sum())
    if totals is not None:
        yield named.assign(end_a=float(totals[0]), end_b=float(totals[1]), closed=closed)


def stream_adaptive_imbalance_bars(
    batches: Iterator[pd.DataFrame], initial_length: float, alpha: float, min_threshold: float
) -> Iterator[pd.DataFrame]:
    """Add ``bar_no``, ``threshold`` and ``closes`` to one market's trades, streamed in tick order,
    for adaptive imbalance bars. Batches are held back only until the first ``initial_length``
    trades, which set the starting expected sign, have arrived."""
    order, bar, state, held = _TickOrder(), 0, None, []
    need = max(1, int(initial_length))

    def label(pdf):
        nonlocal bar
        numbers, limits, closes = adaptive_imbalance_scan(pdf["sign"].to_numpy(dtype=np.float64), state)
        out = pdf.assign(bar_no=bar + numbers, threshold=limits, closes=closes)
        bar += int(closes.sum())
        return out

    for pdf in batches:
        order.check(pdf)
        if state is None:
            held.append(pdf)
            if sum(len(h) for h in held) < need:
                continue
            head = np.concatenate([h["sign"].to_numpy(dtype=np.float64) for h in held])[:need]
            state = AdaptiveState(float(initial_length), float(np.mean(head)), alpha, min_threshold)
            for h in held:
                yield label(h)
            held = []
            continue
        yield label(pdf)
    if held:
        head = np.concatenate([h["sign"].to_numpy(dtype=np.float64) for h in held])[:need]
        state = AdaptiveState(float(initial_length), float(np.mean(head)) if len(head) else 0.0, alpha, min_threshold)
        for h in held:
            yield label(h)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
