"""Respiratory indicators per minute, per episode and per patient."""
