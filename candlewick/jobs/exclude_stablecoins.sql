-- Distinct symbols that are not stablecoins.
SELECT DISTINCT quote FROM candles WHERE quote NOT IN ('BUSD','DAI','GUSD','PAX','TUSD','USDC','USDD','USDH','USDJ','USDP','USDT')
