"""Tests of the marquee library."""
