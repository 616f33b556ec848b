"""Agents, conversation bindings and their verified queries."""
