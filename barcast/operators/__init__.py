"""DataFrame-to-DataFrame steps, all keyed by ticker: bars, features, loads, audits,
forecast history, LSTM inputs, stored models, forecast runs, replay and backtests."""
