-- uses: histogram_bins
SELECT bin_no, bin_low, bin_high, members AS patients FROM histogram_bins WHERE chart = 'monitoring_hours'
