"""Expressions from columns to columns."""
