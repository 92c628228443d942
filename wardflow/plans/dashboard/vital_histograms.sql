-- uses: histogram_bins
SELECT chart AS vital, bin_no, bin_low, bin_high, members AS readings
FROM histogram_bins
WHERE chart <> 'monitoring_hours'
