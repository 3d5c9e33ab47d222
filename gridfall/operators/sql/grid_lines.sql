-- The ten winning lines as patterns over a board's text, in which # stands for the winner's disc.
SELECT unnest([
    '####____________', '____####________', '________####____', '____________####',
    '#___#___#___#___', '_#___#___#___#__', '__#___#___#___#_', '___#___#___#___#',
    '#____#____#____#', '___#__#__#__#___'
]) AS pattern
