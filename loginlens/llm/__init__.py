"""Operators that turn a web crawl into training data for language models."""

from loginlens.runtime import ship_module_with_tasks

ship_module_with_tasks(__name__)
