"""Readers and writers for input tables, CSV files, raw vendor lines, directory trees and published tables."""
