-- uses: timed_ticks
SELECT DISTINCT symbol, epoch_s, price, ts FROM timed_ticks WHERE on_time
