"""Serializable image transforms, saved with a model as lists of named steps and their parameters.

    [{"step": "stretch_contrast", "parameters": {"low": 0, "high": 255}}, {"step": "farm.filters:sharpen"}]

An unqualified name refers to a built-in from `steps`. A custom step is qualified by its module, which must be importable
wherever the model is loaded. No code is serialized, and a spec can only call functions decorated with `image_step`.
"""

import importlib
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from fieldfuse.images import steps


@dataclass(frozen=True)
class ImageChain:
    """A transform that applies the (step, parameters) pairs in `links` in order."""

    links: tuple[tuple[Callable, Mapping], ...] = ()

    @classmethod
    def parse(cls, step_specs: Sequence[Mapping]) -> "ImageChain":
        chain = cls()
        for spec in step_specs:
            chain = chain.then(spec["step"], **spec.get("parameters", {}))
        return chain

    def then(self, step: Callable | str, **parameters: object) -> "ImageChain":
        """Return a new chain with `step` appended, failing fast if it cannot be serialized and reloaded.

        Default arguments are stored explicitly, so changing them later does not affect saved models.
        """
        function = _resolve_step(
            step if isinstance(step, str) else _get_step_name(step)
        )
        bound_args = inspect.signature(function).bind("image", "row", **parameters)
        bound_args.apply_defaults()
        json_params = json.loads(
            json.dumps(dict(list(bound_args.arguments.items())[2:]))
        )
        return ImageChain((*self.links, (function, json_params)))

    def describe(self) -> list[dict]:
        return [
            {"step": _get_step_name(function), "parameters": parameters}
            for function, parameters in self.links
        ]

    def __call__(self, image: np.ndarray, row: Mapping) -> np.ndarray:
        for function, parameters in self.links:
            image = function(image, row, **parameters)
        return image


def _get_step_name(function: Callable) -> str:
    return f"{function.__module__}:{function.__qualname__}".removeprefix(
        f"{steps.__name__}:"
    )


def _resolve_step(name: str) -> Callable:
    module_name, _, function_name = name.rpartition(":")
    function = getattr(
        importlib.import_module(module_name) if module_name else steps,
        function_name,
        None,
    )
    if module_name == "__main__" or not getattr(function, "is_image_step", False):
        raise ValueError(
            f"{name} is not an image step; define it in an importable module and mark it with @image_step"
        )
    return function
