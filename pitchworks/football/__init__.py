"""Standings, line-ups, events, odds and ratings from the football tables."""
