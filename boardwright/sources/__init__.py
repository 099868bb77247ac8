"""Readers and writers for declared tables, shares, folder trees and atomically replaced outputs."""
