import numpy as np
import pytest

from gridcast.llm import suffixes


@pytest.mark.parametrize("memory", [0, 1 << 20])
@pytest.mark.parametrize("letters", [1, 2, 5, 200])
def test_order_equals_comparison_of_all_suffixes(letters, memory):
    rng = np.random.default_rng(letters)
    for size in (0, 1, 2, 3, 50, 700):
        text = np.append(rng.integers(1, letters + 1, size), 0).astype(np.uint8)
        text = np.concatenate([text[:-1], text])  # everything occurs twice
        data = text.tobytes()
        order = [int(x) for piece in suffixes.sorted_suffixes(text, len(text) * 2, memory) for x in piece]
        assert order == sorted(range(len(data) - 1), key=lambda i: data[i:], reverse=True)


def test_limited_depth_sorts_by_the_first_symbols():
    text = np.append(np.tile(np.random.default_rng(0).integers(1, 4, 90), 12), 0).astype(np.uint8)
    data = text.tobytes()
    order = [int(x) for piece in suffixes.sorted_suffixes(text, 20) for x in piece]
    starts = [data[i:i + 20] for i in order]
    assert starts == sorted(starts, reverse=True) and sorted(order) == list(range(len(data) - 1))
