"""Readers that turn landed files, documents and broker topics into typed DataFrames."""
