"""How sentence scores combine into a document's."""

import numpy as np
import pytest

from bridgeledger.llm.toxicity import FAINT, noisy_or


def test_faint_sentences_never_add_up():
    assert noisy_or(np.full(1, 0.01)) == pytest.approx(0.01)
    assert noisy_or(np.append(np.full(100_000, FAINT * 0.9), FAINT)) == pytest.approx(FAINT)
    assert noisy_or(np.append(np.full(100_000, FAINT * 0.9), 0.7)) == pytest.approx(0.7)


def test_telling_sentences_add_up():
    assert noisy_or(np.array([0.4, 0.4, 0.001])) == pytest.approx(1 - 0.6**2)
    assert noisy_or(np.array([1.0, 0.2])) == pytest.approx(1.0)
