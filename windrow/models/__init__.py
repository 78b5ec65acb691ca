"""Lightweight models for filtering out automated traffic and monitoring traffic volume."""
