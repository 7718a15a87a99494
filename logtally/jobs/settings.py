"""Settings for a report run, validated before any processing starts."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import MISSING, dataclass, fields

from pyspark.sql import SparkSession

from logtally import storage


class InvalidSettingsError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


@dataclass(frozen=True)
class ReportSettings:
    """Input and output settings for a report, validated on construction."""

    number_of_results: int
    write_corrupt: bool
    filter_response_codes: Sequence[str | int | None]
    log_location: str
    skip_unreadable_files: bool = False
    single_file: bool = True

    def __post_init__(self) -> None:
        if type(self.number_of_results) is not int or self.number_of_results < 1:
            raise InvalidSettingsError(
                f"number_of_results must be a whole number above 0, not {self.number_of_results!r}"
            )
        if not isinstance(self.filter_response_codes, list | tuple):
            raise InvalidSettingsError(
                f"filter_response_codes must be a list, not {self.filter_response_codes!r}"
            )
        if not isinstance(self.log_location, str) or not self.log_location:
            raise InvalidSettingsError(
                f"log_location must name the logs to read, not {self.log_location!r}"
            )
        for flag in ("write_corrupt", "skip_unreadable_files", "single_file"):
            if not isinstance(getattr(self, flag), bool):
                raise InvalidSettingsError(
                    f"{flag} must be true or false, not {getattr(self, flag)!r}"
                )

    @classmethod
    def from_mapping(cls, values: Mapping[str, object]) -> ReportSettings:
        """Build settings from a mapping. Unknown keys are rejected because they are probably typos."""
        required = {field.name for field in fields(cls) if field.default is MISSING}
        if missing := required - values.keys():
            raise InvalidSettingsError(
                f"missing settings: {', '.join(sorted(missing))}"
            )
        if unknown := values.keys() - {field.name for field in fields(cls)}:
            raise InvalidSettingsError(
                f"unknown settings: {', '.join(sorted(unknown))}"
            )
        return cls(**values)

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> ReportSettings:
        """Load settings from a TOML file on any file system that Spark can access."""
        if not path:
            raise InvalidSettingsError("no configuration file is given")
        try:
            return cls.from_mapping(tomllib.loads(storage.read_text(spark, path)))
        except (
            FileNotFoundError,
            UnicodeDecodeError,
            tomllib.TOMLDecodeError,
        ) as error:
            raise InvalidSettingsError(
                f"cannot read the configuration {path}: {error}"
            ) from error
