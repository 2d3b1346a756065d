"""Build a job's source, target and control table from a TOML file."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martsync.operators.polls import JOURNAL_SCHEMA
from martsync.plans.catch_up import POLL_REPORT_SCHEMA, AuditTables
from martsync.plans.run import RunOptions
from martsync.plans.summary import summary_table
from martsync.schema import (
    ACCOUNTS,
    CONTROL,
    SALES,
    SOURCE_LINES,
    TEXT_EXTRACT,
    UNSIGNED_SALES,
    with_unsigned_ids,
)
from martsync.sources.catalog import BatchTable, ExternalTable, OverwriteTable
from martsync.sources.database import Database
from martsync.sources.database_table import DatabaseTable
from martsync.sources.files import read_dataset
from martsync.sources.monthly_table import MonthlyTable
from martsync.sources.snapshot import Source
from martsync.sources.target import Target
from martsync.streaming.inbox import find_obsolete_state_folders


class ConfigError(ValueError):
    """Raised when a setting required by the job is missing."""


class Config:
    """Job configuration loaded from a TOML file. See the README for the supported sections and keys."""

    def __init__(self, spark: SparkSession, path: Path) -> None:
        self.spark = spark
        self._sections: Mapping[str, Mapping[str, Any]] = tomllib.loads(
            path.read_text(encoding="utf-8")
        )
        self.spec = (
            UNSIGNED_SALES if self._optional("target", "unsigned_ids") else SALES
        )

    def dataset(self, path: str, schema: StructType) -> DataFrame:
        """Read a dataset using the target's id type (signed or unsigned)."""
        return read_dataset(
            self.spark,
            path,
            with_unsigned_ids(schema) if self.spec == UNSIGNED_SALES else schema,
        )

    def source_tables(self) -> tuple[Database, str, str]:
        return (
            self._database("source"),
            self._required("source", "lines"),
            self._required("source", "accounts"),
        )

    def source(self) -> Source:
        """Build the source from two database tables, two datasets, or one text extract with account details."""
        if self._optional("source", "extract"):
            return Source(
                read_dataset(
                    self.spark, self._required("source", "extract"), TEXT_EXTRACT
                )
            )
        if self._optional("source", "url"):
            database, *tables = self.source_tables()
            return database.source(*tables)
        return Source(
            self.dataset(self._required("source", "lines"), SOURCE_LINES),
            self.accounts(),
        )

    def accounts(self) -> DataFrame:
        table_or_path = self._required("source", "accounts")
        if self._optional("source", "url"):
            return self._database("source").read(
                table_or_path, ACCOUNTS, validated=False
            )
        return read_dataset(self.spark, table_or_path, ACCOUNTS)

    def target(self) -> Target:
        if self._optional("target", "url"):
            return DatabaseTable(
                self._database("target"), self._required("target", "table"), self.spec
            )
        return self.monthly_table()

    def monthly_table(self) -> MonthlyTable:
        return MonthlyTable(self.spark, *self._place("target"), self.spec)

    def control(self) -> OverwriteTable:
        return OverwriteTable(self.spark, *self._place("control"), CONTROL)

    def summary(self) -> ExternalTable:
        return summary_table(self.spark, *self._place("summary"))

    def poll_records(self) -> AuditTables:
        name, location = self._place("polls")
        journal = BatchTable(
            self.spark, f"{name}_journal", f"{location}_journal", JOURNAL_SCHEMA
        )
        return AuditTables(
            BatchTable(self.spark, name, location, POLL_REPORT_SCHEMA), journal
        )

    def superseded_folders(self) -> list[str]:
        """List the folders no longer used by the target or by the streams in ``[streams]``."""
        folders = self.monthly_table().superseded_folders()
        for name, folder in self._sections.get("streams", {}).items():
            folders += find_obsolete_state_folders(self.spark, name, folder)
        return folders

    def has(self, section: str) -> bool:
        return section in self._sections

    def run_options(self, strict: bool) -> RunOptions:
        run_settings = self._sections.get("runs", {})
        return RunOptions(
            run_settings.get("folder"), strict, run_settings.get("stage_files", True)
        )

    def _place(self, section: str) -> tuple[str, str]:
        return self._required(section, "table"), self._required(section, "location")

    def _database(self, section: str) -> Database:
        properties = {
            name: str(value)
            for name, value in (self._optional(section, "properties") or {}).items()
        }
        password_env_var = self._optional(section, "password_variable")
        if password_env_var:
            if password_env_var not in os.environ:
                raise ConfigError(
                    f"The environment variable {password_env_var} is not set"
                )
            properties["password"] = os.environ[password_env_var]
        optional_keys = ("connections", "batch_rows", "finite_doubles", "templates")
        settings = {
            name: value
            for name, value in self._sections[section].items()
            if name in optional_keys
        }
        return Database(
            self.spark, self._required(section, "url"), properties, **settings
        )

    def _optional(self, section: str, key: str) -> Any:
        return self._sections.get(section, {}).get(key)

    def _required(self, section: str, key: str) -> Any:
        value = self._optional(section, key)
        if value is None:
            raise ConfigError(
                f"The configuration needs '{key}' in its [{section}] section"
            )
        return value
