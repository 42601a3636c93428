"""Readers, writers and storage of fitted artefacts."""
