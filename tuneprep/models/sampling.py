"""Model protocols and batched next-token sampling for text generation."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

import numpy as np

from tuneprep.arguments import require_non_negative
from tuneprep.defaults import MAX_NEW_TOKENS, SEED, TEMPERATURE

# Output buffers are preallocated, so this limits the batch size to bound memory use.
_NEW_IDS_PER_BATCH = 2**18


class NextTokenModel(Protocol):
    """A model that predicts the next token for a batch of sequences.

    The object is pickled and sent to the executors, so a large model should store the path to its
    weights and load them lazily. The state is an array with one row per sequence.
    """

    eos_id: int
    batch_rows: int

    def start(self, prompts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the initial state for at most ``batch_rows`` prompts."""

    def candidates(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sequence's candidate IDs (ascending) and logits (padded with -inf)."""

    def advance(self, state: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the state after appending one token to each sequence."""


@runtime_checkable
class LastIdModel(Protocol):
    """A ``NextTokenModel`` whose state is the last token ID, with a fast path for sampling."""

    def sampler(self) -> Callable[[int, float, float], int]:
        """Return a function mapping (last ID, temperature, uniform sample) to the next ID."""


@dataclass(frozen=True)
class SamplingConfig:
    """Generation settings. Temperature 0 is greedy decoding, with ties broken by lowest ID."""

    max_new_tokens: int = MAX_NEW_TOKENS
    temperature: float = TEMPERATURE
    seed: int = SEED

    def __post_init__(self):
        require_non_negative(
            max_new_tokens=self.max_new_tokens, temperature=self.temperature
        )


DEFAULT_SAMPLING = SamplingConfig()
GREEDY = SamplingConfig(temperature=0.0)


def generate_token_ids(
    model: NextTokenModel,
    prompts: Sequence[np.ndarray],
    temperatures: np.ndarray,
    seeds: np.ndarray,
    max_new_tokens: int,
) -> Iterator[np.ndarray]:
    """Yield each prompt's new IDs, stopping at EOS, the token limit or when no candidates remain."""
    sampler = model.sampler() if isinstance(model, LastIdModel) else None
    batch_rows = min(model.batch_rows, _NEW_IDS_PER_BATCH // (max_new_tokens + 1) + 1)
    for offset in range(0, len(prompts), batch_rows):
        batch = slice(offset, offset + batch_rows)
        uniforms = _draw_uniforms(seeds[batch], temperatures[batch], max_new_tokens)
        if sampler is None:
            yield from _generate_batch(
                model, prompts[batch], temperatures[batch], uniforms
            )
        else:
            rows = zip(
                model.start(prompts[batch]).tolist(),
                temperatures[batch],
                uniforms,
                strict=True,
            )
            yield from (
                np.fromiter(_generate_sequence(sampler, *row, model.eos_id), np.int32)
                for row in rows
            )


def _generate_sequence(
    sampler: Callable, token: int, temperature: float, uniforms: np.ndarray, eos_id: int
) -> Iterator[int]:
    for uniform in uniforms.tolist():
        token = sampler(token, float(temperature), uniform)
        yield token
        if token == eos_id:
            return


def _draw_uniforms(
    seeds: np.ndarray, temperatures: np.ndarray, steps: int
) -> np.ndarray:
    """Draw one uniform sample per sequence and step, using a separate RNG for each sequence."""
    uniforms = np.zeros((len(seeds), steps))
    for row in np.flatnonzero(temperatures > 0):
        uniforms[row] = np.random.default_rng(int(seeds[row]) % 2**64).random(steps)
    return uniforms


def _generate_batch(
    model: NextTokenModel,
    prompts: Sequence[np.ndarray],
    temperatures: np.ndarray,
    uniforms: np.ndarray,
) -> list[np.ndarray]:
    new_ids = np.zeros(uniforms.shape, np.int32)
    lengths = np.zeros(len(prompts), np.int64)
    active_rows = np.arange(len(prompts))
    state = model.start(prompts)
    for step in range(uniforms.shape[1]):
        ids, logits = model.candidates(state)
        has_next = logits.max(axis=1) > -np.inf
        active_rows = active_rows[has_next]
        state = state[has_next]
        next_ids = ids[
            has_next,
            _sample_from_logits(
                logits[has_next], temperatures[active_rows], uniforms[active_rows, step]
            ),
        ]
        new_ids[active_rows, step] = next_ids
        lengths[active_rows] += 1
        unfinished = next_ids != model.eos_id
        if not unfinished.any():
            break
        active_rows = active_rows[unfinished]
        state = model.advance(state[unfinished], next_ids[unfinished])
    return [ids[:length] for ids, length in zip(new_ids, lengths, strict=True)]


def _sample_from_logits(
    logits: np.ndarray, temperatures: np.ndarray, uniforms: np.ndarray
) -> np.ndarray:
    """Sample one index per row with probability proportional to ``exp(logit / temperature)``."""
    indices = logits.argmax(axis=1)
    do_sample = temperatures > 0
    shifted_logits = logits[do_sample] - logits[do_sample, indices[do_sample], None]
    with np.errstate(over="ignore"):
        cum_weights = np.exp(shifted_logits / temperatures[do_sample, None]).cumsum(
            axis=1
        )
    indices[do_sample] = (
        cum_weights > uniforms[do_sample, None] * cum_weights[:, -1:]
    ).argmax(axis=1)
    return indices
