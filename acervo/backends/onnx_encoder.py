"""A transformer encoder exported to ONNX, run on the executors' CPUs."""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Literal

import numpy as np

from acervo.backends.encoders import Encoder
from acervo.matrices import normalize_rows


@dataclass(frozen=True)
class OnnxEncoder(Encoder):
    """Reads `model.onnx` and `tokenizer.json` from a `folder` that every executor has.

    The model's first output holds a vector per token; `pooling` takes the first of them or their
    mean. A text longer than the model's `window` is encoded window by window and the results are
    averaged, so none of it is lost. Needs the packages `onnxruntime` and `tokenizers`.
    """

    folder: str
    width: int
    window: int = 8192
    pooling: Literal["first", "mean"] = "first"

    def encode(self, texts: Sequence[str], max_tokens: int | None = None) -> np.ndarray:
        weighted_sums = np.zeros((len(texts), self.width))
        for row, text in enumerate(texts):
            for token_ids in self._windows(text, max_tokens):
                weighted_sums[row] += len(token_ids) * self._run(token_ids)
        return normalize_rows(weighted_sums)

    def exceeds(self, text: str, max_tokens: int) -> bool:
        return len(self._tokenizer.encode(text, add_special_tokens=False)) > max_tokens

    def _windows(self, text: str, max_tokens: int | None) -> list[list[int]]:
        """Split token IDs into chunks that fit the context window, each with its special tokens."""
        encoding = self._tokenizer.encode(text)
        ids = encoding.ids
        special_mask = encoding.special_tokens_mask
        if all(special_mask):
            return []
        start = special_mask.index(0)
        end = len(ids) - special_mask[::-1].index(0)
        content = ids[start:end][:max_tokens]
        chunk_size = self.window - (len(ids) - (end - start))
        chunks = (
            content[i : i + chunk_size] for i in range(0, len(content), chunk_size)
        )
        return [ids[:start] + chunk + ids[end:] for chunk in chunks]

    def _run(self, token_ids: list[int]) -> np.ndarray:
        """Run inference on one chunk. On CPU, padding overhead outweighs the gain from batching."""
        ids = np.array([token_ids], np.int64)
        tensors = {
            "input_ids": ids,
            "attention_mask": np.ones_like(ids),
            "token_type_ids": 0 * ids,
        }
        inputs = {spec.name: tensors[spec.name] for spec in self._session.get_inputs()}
        hidden_states = self._session.run(None, inputs)[0][0]
        return (
            hidden_states[0] if self.pooling == "first" else hidden_states.mean(axis=0)
        )

    @cached_property
    def _tokenizer(self) -> Any:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _session(self) -> Any:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark sets OMP_NUM_THREADS to the number of cores allocated to each task.
        options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
        model_path = f"{self.folder}/model.onnx"
        return onnxruntime.InferenceSession(
            model_path, options, providers=["CPUExecutionProvider"]
        )
