"""Readers and writers: tables, CSV exports, file trees and model registries."""
