"""Pure DataFrame operators: candles, indicators, screen, shortlist, trades, order books, positions."""
